"""DuckDB equivalents of the results in ``queries`` that can be expressed in SQL."""

WORD_SIZES = r"""
    WITH sized AS (
        SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
    )
    SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size FROM sized
"""

ARCHIVED_PAGES = """
    WITH hashed AS (
        SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS digest,
            max(page_id) OVER (PARTITION BY payload) AS original
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    )
    SELECT page_id, payload_bytes,
        array_to_string([
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                1 + ((('0x' || substr(digest, 1 + 5 * (n // 4), 5))::BIGINT >> (15 - 5 * (n % 4))) & 31)
            ] FOR n IN range(32)
        ], '') AS payload_digest,
        if(page_id = original, 'response', 'revisit') AS record_type,
        nullif(original, page_id) AS refers_to
    FROM hashed
"""
