-- What is left of every document without the 50-word passages of earlier documents.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words
    FROM documents
), places AS (
    SELECT doc, doc_id, words, generate_subscripts(words, 1) AS place FROM docs
), passages AS (
    SELECT doc, doc_id, place, words[place] AS word,
        if(place + 49 <= len(words), md5(array_to_string(words[place:place + 49], ' ')), NULL) AS passage
    FROM places
), judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) IS DISTINCT FROM doc_id AS seen
    FROM passages
), covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT docs.doc_id, count(place) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (doc)
GROUP BY doc, docs.doc_id
