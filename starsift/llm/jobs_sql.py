"""DuckDB reference queries to independently verify `starsift.llm.jobs` results expressible in SQL."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

CONTAMINATION_SQL = f"""
    WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
    windows AS (
        SELECT item_id::VARCHAR AS item, width,
            unnest([words[n : n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS run
        FROM items WHERE width > 0
    ),
    onwards AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS words
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    ),
    runs AS (
        SELECT doc_id, place, words[:width] AS run
        FROM onwards, (SELECT DISTINCT width FROM windows)
    ),
    covered AS (
        SELECT doc_id, item, unnest(range(place, place + width)) AS word
        FROM runs JOIN windows USING (run)
    )
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id, n_words"""

ARCHIVED_RECORDS_SQL = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload,
            max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest
        FROM pages
    )
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(payload_bytes >= 1000 AND page_id < largest, 'revisit', 'response') AS record_type,
        if(record_type = 'revisit', largest, NULL) AS refers_to
    FROM payloads"""
