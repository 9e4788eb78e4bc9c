-- The award table: one row per award and supplier (one row with null supplier for
-- an award without suppliers), amounts exact, purchase order found by supplier name.
-- DuckDB SQL over a table `releases`; the reference for flatten_awards.
WITH header AS (
    {release_header}
),
per_award AS (
    SELECT
        header.* EXCLUDE (items),
        unnest(awards) AS award,
        CAST(generate_subscripts(awards, 1) - 1 AS INTEGER) AS award_pos
    FROM header
),
priced AS (
    SELECT
        *,
        coalesce(
            CASE
                WHEN regexp_full_match(
                         regexp_replace(award.value.amount, '^\s+|\s+$', '', 'g'),
                         '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    THEN try_cast(regexp_replace(award.value.amount, '^\s+|\s+$', '', 'g') AS DECIMAL(24, 4))
            END,
            CAST(0 AS DECIMAL(24, 4))
        ) AS amount
    FROM per_award
),
per_supplier AS (
    SELECT
        priced.*,
        unnest(award.suppliers).name AS supplier,
        CAST(generate_subscripts(award.suppliers, 1) - 1 AS INTEGER) AS supplier_pos
    FROM priced
    WHERE len(award.suppliers) > 0
    UNION ALL BY NAME
    SELECT priced.*, CAST(NULL AS VARCHAR) AS supplier, CAST(NULL AS INTEGER) AS supplier_pos
    FROM priced
    WHERE coalesce(len(award.suppliers), 0) = 0
)
SELECT
    source,
    release_pos,
    award_pos,
    supplier_pos,
    event_ts,
    year,
    tender_id,
    title,
    buyer,
    supplier,
    amount,
    CAST(amount * 0.000001 AS DECIMAL(31, 10)) AS amount_m,
    award.value.currency AS currency,
    contract_description,
    submission_details,
    CASE
        WHEN supplier IS NOT NULL AND supplier <> '' THEN
            list_transform(
                list_filter(
                    awards,
                    lambda a: list_contains(list_transform(a.suppliers, lambda s: s.name), supplier)
                        AND len(list_filter(contracts, lambda c: c IS NOT NULL AND c.awardID IS NOT DISTINCT FROM a.id)) > 0
                ),
                lambda a: list_filter(contracts, lambda c: c IS NOT NULL AND c.awardID IS NOT DISTINCT FROM a.id)[1].id
            )[1]
    END AS purchase_order,
    method
FROM per_supplier
