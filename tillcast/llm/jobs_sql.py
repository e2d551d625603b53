"""DuckDB reference queries for the job outputs. They assume that the input tables have unique ids.

The deduplication jobs are covered in full. For the scanning and scoring jobs, only the columns that need no
model, checksum or template are covered.
"""

_LOWER_ASCII_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

DUPLICATE_LINES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts
), keys AS (
    SELECT *, regexp_replace({_LOWER_ASCII_SQL("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keys
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_ASCII_SQL("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(1, n_words - 3)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

# DuckDB has no built-in crc32; the caller must register it.
UNIGRAM_SCORES_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out,
           unnest(regexp_extract_all({_LOWER_ASCII_SQL("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (SELECT coalesce(sum(seen + 0.5), 0) + 0.5 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
_SPANS_SQL = """
    SELECT doc_id, '{kind}' AS kind,
           sum(length(gap || found)) OVER (PARTITION BY doc_id ORDER BY place) AS stop, stop - length(found) AS start
    FROM (
        SELECT doc_id, unnest(regexp_extract_all({text}, $${pattern}$$)) AS found,
               unnest(gaps) AS gap, generate_subscripts(gaps, 1) AS place
        FROM (SELECT *, regexp_split_to_array({text}, $${pattern}$$) AS gaps FROM documents)
    )
    QUALIFY length(regexp_extract(found, $${pattern}$$, {group})) >= {least}
""".format

GENERIC_SECRETS_SQL = f"""
WITH spans AS (
    {_SPANS_SQL(kind="assign", text=_LOWER_ASCII_SQL("text"), pattern=_ASSIGNMENT_PATTERN, group=2, least=8)}
    UNION ALL {_SPANS_SQL(kind="access", text="text", pattern="AKIA[A-Z0-9]+", group=0, least=16)}
    UNION ALL {_SPANS_SQL(kind="hex", text="text", pattern="[0-9a-f]+", group=0, least=32)}
)
SELECT doc_id, count(*) FILTER (kind = 'assign') AS n_assign, count(*) FILTER (kind = 'access') AS n_access,
       count(*) FILTER (kind = 'hex') AS n_hex,
       sha256(coalesce(string_agg(
           kind || ':' || start || ':' || stop, ',' ORDER BY start, list_position(['assign', 'access', 'hex'], kind)
       ), '')) AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id) GROUP BY doc_id
"""

LICENSE_NAMES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_ASCII_SQL("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), places AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER ahead AS phrase,
           CASE WHEN phrase ^@ 'gnu general public license ' THEN 'gpl' WHEN phrase ^@ 'apache license ' THEN 'apache'
                WHEN phrase ^@ 'cc by ' THEN 'cc-by' WHEN phrase ^@ 'mit license ' THEN 'mit' END AS name
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
)
SELECT doc_id, count(place) AS n_words, count(name) AS n_base,
       min(place) FILTER (name IS NOT NULL) AS first_word, max(place) FILTER (name IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '') AS base_labels
FROM documents LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""
