-- Award rows of the filter prototype: one row per supplier entry of awards that
-- have suppliers, with award status, the process id as written and the amount left
-- null when invalid. DuckDB SQL over `releases`; the reference for flatten_supplied_awards.
WITH header AS (
    {release_header}
),
per_award AS (
    SELECT
        source,
        release_pos,
        event_ts,
        year,
        raw_tender_id,
        title,
        buyer,
        unnest(awards) AS award,
        CAST(generate_subscripts(awards, 1) - 1 AS INTEGER) AS award_pos
    FROM header
)
SELECT
    source,
    release_pos,
    award_pos,
    CAST(generate_subscripts(award.suppliers, 1) - 1 AS INTEGER) AS supplier_pos,
    event_ts,
    year,
    raw_tender_id AS tender_id,
    title,
    buyer,
    unnest(award.suppliers).name AS supplier,
    CASE
        WHEN regexp_full_match(
                 regexp_replace(award.value.amount, '^\s+|\s+$', '', 'g'),
                 '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(regexp_replace(award.value.amount, '^\s+|\s+$', '', 'g') AS DECIMAL(24, 4))
    END AS amount,
    award.value.currency AS currency,
    award.status AS award_status
FROM per_award
WHERE len(award.suppliers) > 0
