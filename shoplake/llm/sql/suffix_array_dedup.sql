-- What is left of every document without the 400-byte strings that occur twice.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), places AS (
    SELECT doc, bytes, unnest(generate_series(1, octet_length(bytes))) AS place FROM docs
), passages AS (
    SELECT doc, place, hex(bytes[place:place]) AS byte,
        if(place + 399 <= octet_length(bytes), md5_number(bytes[place:place + 399]), NULL) AS passage
    FROM places
), judged AS (
    SELECT doc, place, byte, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM passages
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc ORDER BY place ROWS 399 PRECEDING) AS removed
    FROM judged
), spans AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM docs LEFT JOIN spans USING (doc)
GROUP BY doc, doc_id
