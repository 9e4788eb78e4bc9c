-- Release-level fields of every release row: chosen date text, local timestamp and
-- year, recovered process id, the contract description it came from, and method.
-- DuckDB SQL over a table `releases`; the reference for the Spark flattening.
SELECT
    source,
    release_pos,
    buyer.name AS buyer,
    tender.title AS title,
    tender.submissionMethodDetails AS submission_details,
    tender.id AS raw_tender_id,
    awards,
    contracts,
    tender.items AS items,
    date_text,
    event_ts,
    CAST(year(event_ts) AS INTEGER) AS year,
    CAST(month(event_ts) AS INTEGER) AS month,
    tender_id,
    contract_description,
    CASE
        WHEN tender_id IS NOT NULL AND tender_id <> ''
             AND regexp_extract(tender_id, '-([A-Z]{2,4})\p{Nd}+$', 1) <> ''
            THEN regexp_extract(tender_id, '-([A-Z]{2,4})\p{Nd}+$', 1)
        WHEN contains(method_text, 'contratación directa')
             OR contains(method_text, 'contratacion directa')
             OR contains(method_text, 'contratación-directa') THEN 'CDI'
        WHEN contains(method_text, 'licitación pública')
             OR contains(method_text, 'licitacion publica')
             OR contains(method_text, 'licitacion pública')
             OR contains(method_text, 'licitacion-publica')
             OR contains(method_text, 'licitación-publica') THEN 'LPU'
        ELSE 'Otro'
    END AS method
FROM (
    SELECT
        *,
        concat_ws(
            ' ',
            CASE WHEN tender.title <> '' THEN lower(tender.title) END,
            CASE WHEN tender.submissionMethodDetails <> '' THEN lower(tender.submissionMethodDetails) END,
            CASE WHEN contract_description <> '' THEN lower(contract_description) END
        ) AS method_text
    FROM (
        SELECT
            *,
            CASE
                WHEN regexp_full_match(
                         date_text,
                         '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
                     AND substr(date_text, 1, 4) <> '0000'
                    THEN try_cast(replace(regexp_replace(date_text, '(Z|[+-][0-9]{2}:[0-9]{2})$', ''), 'T', ' ') AS TIMESTAMP)
            END AS event_ts,
            CASE
                WHEN recovering AND regexp_extract(contract_description, 'Proceso Nº ([0-9\-]+-[A-Z]+\p{Nd}+)', 1) <> ''
                    THEN regexp_extract(contract_description, 'Proceso Nº ([0-9\-]+-[A-Z]+\p{Nd}+)', 1)
                ELSE tender.id
            END AS tender_id
        FROM (
            SELECT
                *,
                coalesce(
                    nullif(tender.period.startDate, ''),
                    nullif(struct_extract(awards[1], 'date'), ''),
                    nullif(struct_extract(contracts[1], 'dateSigned'), ''),
                    nullif("date", '')
                ) AS date_text,
                (tender.id IS NULL OR tender.id = '') AND coalesce(len(contracts), 0) > 0 AS recovering,
                CASE
                    WHEN (tender.id IS NULL OR tender.id = '') AND coalesce(len(contracts), 0) > 0
                        THEN coalesce(struct_extract(contracts[1], 'description'), '')
                END AS contract_description
            FROM releases
        )
    )
)
