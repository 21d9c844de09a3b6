"""Column expressions for cleaning and tokenising post text.

Every function here maps a Column to a Column with built-in Spark
expressions only, so the work stays inside the JVM (no Python worker) and
runs row by row without a shuffle.

Regular expressions use explicit character classes instead of ``\\w`` and
``\\s``: Java's shorthands disagree with the intended Unicode rules (Java's
``\\w`` deletes ``é``; ``(?U)\\w`` keeps combining marks).
"""

from __future__ import annotations

from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: U+0009..U+000D, U+001C..U+001F, U+0085 and every Unicode
# separator (category Z). This is the set Python's str.isspace() accepts.
WS = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"

# The same characters one by one.
WS_CHARS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# Letters, numbers and underscore: the characters cleaning keeps.
WORD_CHARS = r"\p{L}\p{N}_"

# The same class. Java looks up characters that are listed one by one in a table, far faster than it
# tests categories, and most characters of a post are these.
LISTED_WORD_CHARS = ascii_letters + WORD_CHARS


def clean_text(text: Column) -> Column:
    """Clean raw post text by a fixed sequence of removals, keeping case.

    Steps, in order (order matters):

    1. delete ``@`` plus the following run of ``[A-Za-z0-9_]`` (mentions);
    2. delete ASCII digits, double quotes and apostrophes;
    3. put a space on both sides of each ``/`` or ``_`` lying between two
       ASCII letters;
    4. delete ``#``;
    5. delete ``RT`` plus the white-space run after it, even inside a word;
    6. delete ``http://`` / ``https://`` links up to the next white space;
    7. newline to space;
    8. delete everything but letters, numbers, ``_`` and white space
       (emoji, punctuation and combining marks go);
    9. collapse runs of two or more white-space characters to one space;
    10. delete remaining tabs;
    11. strip white space from both ends.

    Known consequences kept on purpose: ``SMART phone`` becomes
    ``SMAphone``, a lone tab glues two words, and URL paths cut by step 3
    survive step 6.
    """
    c = F.regexp_replace(text, r"@[A-Za-z0-9_]++", "")
    c = F.regexp_replace(c, r"[0-9\"']++", "")
    # Looking back from the sign, not from every character of the text.
    c = F.regexp_replace(c, r"([/_])(?<=[a-zA-Z][/_])(?=[a-zA-Z])", " $1 ")
    c = F.replace(c, F.lit("#"), F.lit(""))
    c = F.regexp_replace(c, f"RT[{WS}]++", "")
    c = F.regexp_replace(c, f"https?://[^{WS}]++", "")
    c = F.replace(c, F.lit("\n"), F.lit(" "))
    c = F.regexp_replace(c, f"[^ {LISTED_WORD_CHARS}{WS}]++", "")
    # Whatever is no word character is white space by now.
    c = F.regexp_replace(c, f"[^{LISTED_WORD_CHARS}]{{2,}}+", " ")
    c = F.replace(c, F.lit("\t"), F.lit(""))
    return F.btrim(c, F.lit(WS_CHARS))


def split_ws(text: Column) -> Column:
    """Split on runs of white space; no empty tokens (``''`` gives ``[]``)."""
    return F.regexp_extract_all(text, F.lit(f"[^{WS}]+"), 0)


def strip_ascii_punct(text: Column) -> Column:
    """Delete the 32 ASCII punctuation characters."""
    return F.regexp_replace(text, r"\p{Punct}", "")


def lower_simple(text: Column) -> Column:
    """Lower case, character by character: ``İ`` gives ``i``, and ``Σ`` gives ``σ`` at word ends too."""
    return F.lower(F.replace(F.replace(text, F.lit("İ"), F.lit("i")), F.lit("Σ"), F.lit("σ")))


def word_tokens(cleaned: Column) -> Column:
    """Lower-cased tokens of cleaned text, punctuation removed, stopwords kept."""
    return split_ws(lower_simple(strip_ascii_punct(cleaned)))


def content_tokens(cleaned: Column, stopwords: list[str]) -> Column:
    """Tokens for word counts: ``word_tokens`` without stopwords.

    Order and repeats are kept (``not good good`` gives ``[good, good]``).
    The stopword test compiles to a hash-set lookup (``InSet``).
    """
    toks = word_tokens(cleaned)
    if not stopwords:
        return toks
    return F.filter(toks, lambda t: ~t.isin(stopwords))


def terms(text: Column) -> Column:
    """Model terms: lower-cased maximal runs of 2+ letters, numbers or ``_``."""
    return F.regexp_extract_all(lower_simple(text), F.lit(f"[{LISTED_WORD_CHARS}]{{2,}}+"), 0)


def has_word_char(text: Column) -> Column:
    """True when the text holds at least one letter or number."""
    return text.rlike(r"[\p{L}\p{N}]")


def is_blank(text: Column) -> Column:
    """True for the empty string or white space only."""
    return text.rlike(f"^[{WS}]*\\z")


def clean_text_sql(column: str) -> str:
    """DuckDB expression equal to ``clean_text`` (reference SQL for tests).

    DuckDB's regular expressions have no lookaround, so the slash and
    underscore spacing step matches the letters themselves, twice, to catch
    overlapping matches such as ``a/b/c``.
    """
    ws = WS.replace("\\", "\\")

    def rr(expr: str, pattern: str, repl: str) -> str:
        return f"regexp_replace({expr}, '{pattern}', '{repl}', 'g')"

    c = rr(column, "@[A-Za-z0-9_]+", "")
    c = rr(c, "[0-9\"'']", "")
    c = rr(c, "([a-zA-Z])([/_])([a-zA-Z])", "\\1 \\2 \\3")
    c = rr(c, "([a-zA-Z])([/_])([a-zA-Z])", "\\1 \\2 \\3")
    c = rr(c, "#", "")
    c = rr(c, f"RT[{ws}]+", "")
    c = rr(c, f"https?://[^{ws}]+", "")
    c = rr(c, "\\n", " ")
    c = rr(c, f"[^{WORD_CHARS}{ws}]", "")
    c = rr(c, f"[{ws}]{{2,}}", " ")
    c = rr(c, "\\t", "")
    return rr(c, f"^[{ws}]+|[{ws}]+$", "")


# Reference SQL (DuckDB) for the cleaned corpus texts.
CLEAN_TEXT_SQL = f"""
SELECT dataset_id, text, {clean_text_sql('text')} AS cleaned_text
FROM (
  SELECT p.dataset_id, p.body AS text
  FROM posts p JOIN datasets d ON p.dataset_id = d.dataset_id
  WHERE p.body IS NOT NULL AND p.body <> '' AND p.body <> d.header
  GROUP BY p.dataset_id, p.body
)
"""
