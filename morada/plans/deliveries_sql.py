"""DuckDB reference queries for the jobs in `deliveries` that read text files."""

SCAN_JSON_RECORDS = r"""
WITH files AS (
    SELECT path, split_part(path, '/', 2) AS transacao, TRY(decode(content)) AS text
    FROM landing_files WHERE regexp_full_match(path, 'dumps/[^/]+/[^/]*\.json')),
arrays AS (
    SELECT path, transacao,
        CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'ARRAY' THEN json_extract(text, '$[*]') END END
        AS items
    FROM files),
judged AS (
    SELECT *, coalesce(len([r FOR r IN items IF json_type(r) = 'OBJECT']) = len(items), false) AS valid FROM arrays)
SELECT path, transacao, valid,
    CASE WHEN valid THEN len(items) END AS records,
    CASE WHEN valid THEN len(list_distinct([
        CASE WHEN json_type(r, '$.url_imovel') = 'VARCHAR' THEN r ->> '$.url_imovel'
             WHEN json_type(r, '$.url') = 'VARCHAR' THEN r ->> '$.url' END FOR r IN items])) END AS urls,
    CASE WHEN valid THEN len([r FOR r IN items
        IF json_type(r, CASE transacao WHEN 'aluguel' THEN '$.content' ELSE '$.conteudo' END) = 'OBJECT'])
    END AS with_payload
FROM judged"""

SCAN_TRAINING_CSV = r"""
WITH lines AS (
    SELECT path, unnest(regexp_split_to_array(decode(content), '\r?\n')[2:]) AS line
    FROM landing_files WHERE regexp_full_match(path, 'prices/[^/]*\.csv')),
fields AS (SELECT path, [regexp_replace(f, '^"(.*)"$', '\1') FOR f IN string_split(line, ',')] AS texts FROM lines),
typed AS (
    SELECT path, texts[13] AS furnishingstatus,
        [CASE WHEN regexp_full_match(f, '\d+') THEN TRY_CAST(f AS BIGINT) END FOR f IN texts] AS n,
        [CASE f WHEN 'yes' THEN true WHEN 'no' THEN false END FOR f IN texts] AS b
    FROM fields WHERE len(texts) = 13 AND texts[13] IN ('furnished', 'semi-furnished', 'unfurnished'))
SELECT * FROM (
    SELECT path, n[1] AS price, n[2] AS area, n[3] AS bedrooms, n[4] AS bathrooms, n[5] AS stories, b[6] AS mainroad,
        b[7] AS guestroom, b[8] AS basement, b[9] AS hotwaterheating, b[10] AS airconditioning, n[11] AS parking,
        b[12] AS prefarea, furnishingstatus
    FROM typed)
WHERE COLUMNS(*) IS NOT NULL"""
