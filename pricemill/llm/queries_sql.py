"""DuckDB SQL reference implementations for the queries in ``queries`` that can be expressed in SQL."""

from pricemill.llm.corpus import WORD_CHARACTERS
from pricemill.llm.decontamination import UNSPACED_CHARACTERS


def _words_sql(text_expr: str) -> str:
    return f"regexp_extract_all(lower({text_expr}), '[{WORD_CHARACTERS}]+')"


_WORDS = _words_sql(
    rf"if(is_short, regexp_replace(text, '[{UNSPACED_CHARACTERS}]', ' \0 ', 'g'), text)"
)


def _shingles_sql(table: str, id_col: str) -> str:
    return f"""(
    SELECT DISTINCT {id_col}, is_short, shingle FROM (
        SELECT {id_col}, is_short,
            unnest([array_to_string(words[i : i + n - 1], ' ') for i in range(1, len(words) - n + 2)]) AS shingle
        FROM (SELECT {id_col}, is_short, n, {_WORDS} AS words FROM {table})))"""


CONTAMINATED_DOCUMENTS_SQL = f"""
WITH sized AS (
    SELECT *, least(len({_WORDS}), 5) AS n
    FROM (SELECT item_id, text, len({_words_sql("text")}) < 5 AS is_short FROM benchmark)
    WHERE len({_WORDS}) > 0),
readings AS (SELECT doc_id, text, ways.* FROM documents, (SELECT DISTINCT is_short, n FROM sized) AS ways),
items AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM {_shingles_sql("sized", "item_id")}),
contained AS (
    SELECT doc_id, item_id, count(*) / size AS share
    FROM {_shingles_sql("readings", "doc_id")} JOIN items USING (is_short, shingle)
    GROUP BY doc_id, item_id, size HAVING share >= 0.5)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items, coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN contained USING (doc_id) GROUP BY doc_id
"""
