-- The item table: one row per tender item with a code and a description, carrying
-- its release's year, buyer and whole award total; releases whose date text does
-- not parse give no items. DuckDB SQL over `releases`; the reference for flatten_items.
WITH header AS (
    {release_header}
),
totals AS (
    SELECT
        *,
        CAST(coalesce(
            list_sum(list_transform(awards, lambda a: CAST(
                coalesce(
                    CASE
                        WHEN regexp_full_match(
                                 regexp_replace(a.value.amount, '^\s+|\s+$', '', 'g'),
                                 '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                            THEN try_cast(regexp_replace(a.value.amount, '^\s+|\s+$', '', 'g') AS DECIMAL(24, 4))
                    END,
                    CAST(0 AS DECIMAL(24, 4))
                ) * 0.000001 AS DECIMAL(31, 10)))),
            0
        ) AS DECIMAL(35, 10)) AS total_m
    FROM header
    WHERE date_text IS NULL OR event_ts IS NOT NULL
),
per_item AS (
    SELECT
        source,
        release_pos,
        year,
        buyer,
        total_m,
        unnest(items) AS item,
        CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_pos
    FROM totals
),
keyed AS (
    SELECT
        *,
        CASE
            WHEN item.classification.id IS NOT NULL AND item.classification.id <> '' THEN item.classification.id
            ELSE item.id
        END AS item_code
    FROM per_item
)
SELECT
    source,
    release_pos,
    item_pos,
    year,
    item_code,
    substr(item.description, 1, 80) AS item_description,
    buyer,
    total_m AS amount_m,
    coalesce(
        CASE
            WHEN regexp_full_match(
                     regexp_replace(item.quantity, '^\s+|\s+$', '', 'g'),
                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(regexp_replace(item.quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(24, 4))
        END,
        CAST(0 AS DECIMAL(24, 4))
    ) AS quantity
FROM keyed
WHERE item_code IS NOT NULL AND item_code <> ''
  AND item.description IS NOT NULL AND item.description <> ''
