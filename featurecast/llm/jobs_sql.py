"""DuckDB reference queries for the text jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from featurecast.llm.boilerplate import ENTITIES, ENTITY, INLINE_TAGS
from featurecast.llm.license_notices import NOTICES, PHRASES
from featurecast.llm.licenses import NAME_PATTERN

STRIP_PAGE_BOILERPLATE = rf"""
WITH visible AS (
    SELECT page_id,
        lower(regexp_extract(url, '^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#:\s]*)', 1)) AS host,
        regexp_replace(html, '(?is)<(?:script\b.*?(?:</script>|\z)|style\b.*?(?:</style>|\z)'
            || '|!--.*?(?:-->|\z)|/?(?:{INLINE_TAGS})\b[^<>]*>)', '', 'g') AS blocks
    FROM pages
), parted AS (
    SELECT page_id, host, string_split(
        trim(regexp_replace(blocks, '(<[^<>]*>\s*)+', chr(10), 'g'), chr(10)), '&') AS parts
    FROM visible
), entities AS (
    SELECT page_id, place, if(place = 1, '', '&') || rest AS part,
        regexp_extract(part, '{ENTITY}', 1) AS name,
        CASE WHEN name LIKE '#%' THEN ('0' || lower(name[2:]))::INTEGER
            ELSE (MAP {ENTITIES})[name] END AS point
    FROM (SELECT page_id, unnest(parts) AS rest, generate_subscripts(parts, 1) AS place FROM parted)
), decoded AS (
    SELECT page_id, string_agg(
        if(point BETWEEN 1 AND {0xD7FF} OR point BETWEEN {0xE000} AND {0x10FFFF},
            chr(point) || part[length(name) + 3:], part), '' ORDER BY place) AS plain
    FROM entities
    GROUP BY page_id
), split AS (
    SELECT page_id, host, coalesce(host, '') AS site,
        count(*) OVER (PARTITION BY coalesce(host, '')) AS site_pages,
        string_split(plain, chr(10)) AS lines
    FROM parted LEFT JOIN decoded USING (page_id)
), numbered AS (
    SELECT page_id, site, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM split
), counted AS (
    SELECT *, count(DISTINCT page_id) OVER (PARTITION BY site, bare) AS n_pages
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM numbered)
), remaining AS (
    SELECT page_id, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY place) AS text
    FROM counted
    WHERE bare = '' OR n_pages = 1 OR n_pages / site_pages <= 0.05
    GROUP BY page_id
)
SELECT page_id, host, coalesce(len(lines), 0) AS n_lines,
    n_lines - coalesce(n_kept, 0) AS n_dropped,
    CASE WHEN lines IS NOT NULL THEN coalesce(text, '') END AS text
FROM split LEFT JOIN remaining USING (page_id)
"""

_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

SCAN_DOCUMENT_LICENSES = f"""
WITH split AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word,
        generate_subscripts(words, 1) - 1 AS place
    FROM split
), ahead AS (
    SELECT *, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS wording
    FROM placed
), named AS (
    SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
        list(DISTINCT label) AS base
    FROM ahead JOIN (VALUES {", ".join(map(repr, PHRASES.items()))}) AS phrases(phrase, label)
        ON starts_with(wording, phrase || ' ')
    GROUP BY doc_id
), templates AS (
    SELECT label, text, len({_WORDS}) AS length, list_distinct({_WORDS}) AS wanted
    FROM (VALUES {", ".join(map(repr, NOTICES))}) AS notices(label, text)
), marked AS (
    SELECT label, template AS text, length, {_WORDS} AS names
    FROM (
        SELECT label, text AS template, length,
            array_to_string(regexp_extract_all(text, '{NAME_PATTERN}', 1), ' ') AS text
        FROM templates)
), blocks AS (
    SELECT doc_id, block, label, text, size, list(DISTINCT word) AS shared,
        count(DISTINCT word) / size AS containment
    FROM (SELECT *, unnest([place // 48 - 1, place // 48]) AS block FROM placed)
    JOIN (SELECT label, text, len(wanted) AS size, unnest(wanted) AS word FROM templates)
        USING (word)
    WHERE block * 48 BETWEEN 0 AND greatest(n - 49, 0)
    GROUP BY doc_id, block, label, text, size
    HAVING 100 * count(DISTINCT word) >= 85 * size
), windows AS (
    SELECT *, words[block * 48 + shift + 1 : block * 48 + least(shift + 2 * length, 96)] AS held
    FROM (
        SELECT *, unnest(range(0, 96, (length + 7) // 8)) AS shift
        FROM blocks JOIN marked USING (label, text))
    JOIN split USING (doc_id)
), matches AS (
    SELECT DISTINCT doc_id, block, label, shared, containment
    FROM windows
    WHERE 100 * len(list_intersect(held, shared)) >= 85 * size AND list_has_all(held, names)
), noticed AS (
    SELECT doc_id, list(DISTINCT label) AS found, max(containment) AS containment
    FROM matches AS one
    WHERE NOT EXISTS (
        SELECT 1 FROM matches AS other
        WHERE other.doc_id = one.doc_id AND abs(other.block - one.block) <= 1
            AND list_has_all(other.shared, one.shared)
            AND (len(other.shared) > len(one.shared) OR other.containment > one.containment))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(array_to_string(list_sort(base), ','), '') AS base_labels,
    coalesce(array_to_string(list_sort(list_distinct(list_concat(base, found))), ','), '')
        AS labels,
    if(base IS NULL, coalesce(containment, 0), 1)::DOUBLE AS score
FROM split LEFT JOIN named USING (doc_id) LEFT JOIN noticed USING (doc_id)
"""

SEARCH_BENCHMARK_ITEMS = f"""
WITH counted AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_WORDS}) AS term FROM documents)
    GROUP BY doc_id, term
), postings AS (
    SELECT *, (SELECT count(DISTINCT doc_id) FROM counted) AS n_docs,
        sum(tf) OVER (PARTITION BY doc_id) AS n, count(*) OVER (PARTITION BY term) AS df,
        (SELECT sum(tf) FROM counted) AS n_terms
    FROM counted
), scored AS (
    SELECT item_id, doc_id,
        sum(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_docs // n_terms)))) AS score
    FROM (SELECT item_id, unnest(list_distinct({_WORDS})) AS term FROM benchmark)
    JOIN postings USING (term)
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score::BIGINT AS score
FROM scored
WHERE score > 0
QUALIFY rank <= 10
"""
