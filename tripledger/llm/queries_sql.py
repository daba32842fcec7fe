"""Brute-force DuckDB SQL reference implementations of `queries`, for tests on small tables."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = _WORDS.format(
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Connected components. Requires `nodes(id)` and a symmetric edge list `links(id, other)`.
_COMPONENTS = """
reach(id, other) AS (
    SELECT id, id FROM nodes
    UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
),
components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)"""

TEXT_GROUPS_SQL = f"""
WITH RECURSIVE
words AS (SELECT doc_id AS id, {_LOWER_WORDS} AS w FROM documents),
nodes AS (
    SELECT id, if(len(w) < 2, w, list_distinct([w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))])) AS shingles
    FROM words
),
held AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS (
    SELECT a.id, b.id AS other FROM held a JOIN held b ON a.shingle = b.shingle AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),{_COMPONENTS}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)"""

VECTOR_GROUPS_SQL = f"""
WITH RECURSIVE
nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v, label FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.id <> b.id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
),{_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links,
       component_id, id = component_id AS kept
FROM components"""

QUALITY_VERDICTS_SQL = rf"""
WITH
split AS (
    SELECT doc_id, source, coalesce(text, '') AS text, {_WORDS.format("text")} AS w,
           [l FOR l IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, i FROM (
        SELECT doc_id, unnest(range(1, len(w) - 1)) AS i, unnest(w) AS a, unnest(w[2:]) AS b, unnest(w[3:]) AS c
        FROM split
    )
    WHERE i IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, a, b, c) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS place FROM windows)
    GROUP BY doc_id
),
lines AS (
    SELECT doc_id, source, version, length(squeezed) AS chars,
           regexp_replace(lower(squeezed), '[0-9]+', '0', 'g') AS line
    FROM (
        SELECT doc_id, source, md5(text) AS version,
               regexp_replace(unnest(lines), '[\x20\x09-\x0D]', '', 'g') AS squeezed
        FROM split
    )
),
removed AS (
    SELECT doc_id, count(*) AS n, sum(chars)::BIGINT AS chars FROM (
        FROM lines QUALIFY count(DISTINCT version) OVER (PARTITION BY source, line) > if(
            min(chars) OVER (PARTITION BY source, line) > 9,
            3, greatest(3, 0.005 * count(DISTINCT version) OVER (PARTITION BY source))
        )
    ) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats.n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       coalesce(removed.n, 0) AS n_removed_lines, coalesce(removed.chars, 0) AS removed_chars,
       2 * removed_chars > word_chars AS depleted, NOT base_failed AND NOT depleted AS kept
FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN removed USING (doc_id)"""

# The columns of `pitman_yor_scores` that do not depend on sampling. Requires `folds(doc_id, held_out)`.
UNIGRAM_SCORES_SQL = f"""
WITH
tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS}, ' end')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
sizes AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, (SELECT n FROM sizes) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT n + v + 1 FROM sizes))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""
