"""Column expressions over SQL templates: the read test, the comparison
form, placeholders and table references.

The comparison form is built in one left-to-right pass: a tokeniser splits
the SQL into quoted text, identifier placeholders, ``--`` comments and other
text, each token is normalised on its own (``transform``), and the pieces are
joined again. Token boundaries never split a white space run, so normalising
tokens separately equals normalising the whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from embedsql.functions.text import WS_CLASS, bind, lit_re, lstrip_ws, strip_ws

# Leading white space, then any number of "-- comment<LF>" or
# "/* comment */ <white space>" blocks. The group is possessive: otherwise
# matching recurses once per comment and a long header overflows the stack.
LEADING_COMMENTS_RE = r"(?s)^" + WS_CLASS + r"*(?:--[^\n]*\n|/\*.*?\*/" + WS_CLASS + r"*)*+"


def strip_leading_comments(sql: Column) -> Column:
    """The SQL after leading comments, lower-cased, leading space removed."""
    return lstrip_ws(F.lower(F.regexp_replace(sql, lit_re(LEADING_COMMENTS_RE), F.lit(""))))


def is_read_query(sql: Column) -> Column:
    """A plain prefix test: the text after leading comments starts with
    ``select`` or ``with`` (any case)."""
    return bind(strip_leading_comments(sql), lambda rest: rest.startswith("select") | rest.startswith("with"))


def first_word(sql: Column) -> Column:
    """First run of ASCII letters after leading comments ('' if none)."""
    return F.regexp_extract(strip_leading_comments(sql), r"^[a-z]+", 0)


_IDENT = r"[\p{L}_][\p{L}\p{N}_]*"
PLACEHOLDER_RE = r"\{\{" + WS_CLASS + r"*(" + _IDENT + r")" + WS_CLASS + r"*\}\}"
CANON_TOKEN_RE = (
    r"'[^']*'"
    r'|"[^"]*"'
    r"|" + PLACEHOLDER_RE.replace("(", "(?:", 1)
    + r"|--[^\r\n]*(?:\r\n|\r|\n)?"
    + r"|[^'\"{\-]+"
    + r"|[\s\S]"
)
# Spaces next to these characters carry no meaning.
_TIGHT_RE = r" ?([,()=<>+/]) ?"


def _canon_token(t: Column) -> Column:
    c = F.substring(t, 1, 1)
    quoted = c.isin("'", '"') & (F.length(t) >= 2) & (F.substring(t, -1, 1) == c)
    placeholder = t.rlike("^" + PLACEHOLDER_RE + "$")
    comment = t.startswith("--")
    other = F.regexp_replace(
        F.lower(F.regexp_replace(t, lit_re(WS_CLASS + "+"), F.lit(" "))), lit_re(_TIGHT_RE), F.lit("$1")
    )
    return (
        F.when(quoted, F.regexp_replace(t, lit_re(PLACEHOLDER_RE), F.lit("{{$1}}")))
        .when(placeholder, F.regexp_replace(t, lit_re(PLACEHOLDER_RE), F.lit("{{$1}}")))
        .when(comment, F.lower(F.regexp_replace(t, lit_re("\r\n?\\z"), F.lit("\n"))))
        .otherwise(other)
    )


def canonical_sql(sql: Column) -> Column:
    """The comparison form of an SQL text.

    Quoted text stays verbatim; identifier placeholders lose inner spaces and
    keep their case; ``--`` comments are lower-cased and keep their line
    break; elsewhere white space runs become one space, spaces next to
    ``, ( ) = < > + /`` go, and letters are lower-cased. The ends are trimmed.
    """
    tokens = F.regexp_extract_all(sql, lit_re(CANON_TOKEN_RE), 0)
    return strip_ws(F.array_join(F.transform(tokens, _canon_token), ""))


def placeholder_names(sql: Column) -> Column:
    """Trimmed insides of every ``{{...}}`` (up to the first ``}}``)."""
    inner = F.regexp_extract_all(sql, lit_re(r"(?s)\{\{(.*?)\}\}"), 1)
    return F.transform(inner, strip_ws)


# Table references: the name after a whole-word FROM or JOIN outside quotes
# and comments. Quoted text and comments are blanked first.
_MASK_TOKEN_RE = r"""'[^']*'|"[^"]*"|--[^\n]*|(?s:/\*.*?\*/)|[^'"/\-]+|[\s\S]"""
_REF_RE = r"(?i)(?<![\p{L}\p{N}_])(?:from|join)" + WS_CLASS + r"+([A-Za-z0-9_.\p{L}\p{N}]+)"
_CTE_RE = r"(?i)(?:(?<![\p{L}\p{N}_])with|,)" + WS_CLASS + r"*(?:recursive" + WS_CLASS + r"+)?([\p{L}\p{N}_.]+)" + WS_CLASS + r"+as(?![\p{L}\p{N}_])"


def masked_sql(sql: Column) -> Column:
    """The SQL with each quoted text replaced by a control character (so no
    name can follow FROM there) and each comment by a space (as SQL lexes
    it), scanning once from the left."""

    def mask(t):
        quoted = t.rlike("(?s)^('.*'|\".*\")$") & (F.length(t) >= 2)
        comment = t.startswith("--") | (t.startswith("/*") & t.endswith("*/") & (F.length(t) >= 4))
        return F.when(quoted, F.lit("\u0001")).when(comment, F.lit(" ")).otherwise(t)

    tokens = F.regexp_extract_all(sql, lit_re(_MASK_TOKEN_RE), 0)
    return F.array_join(F.transform(tokens, mask), "")


def referenced_tables(sql: Column) -> Column:
    """Distinct lower-cased names read after FROM or JOIN, minus the names
    the same SQL defines as common table expressions."""
    m = masked_sql(sql)
    refs = F.transform(F.regexp_extract_all(m, lit_re(_REF_RE), 1), F.lower)
    ctes = F.transform(F.regexp_extract_all(m, lit_re(_CTE_RE), 1), F.lower)
    return F.array_distinct(F.array_except(refs, ctes))


def word_tokens(canonical: Column) -> Column:
    """Runs of non-space characters of a canonical form."""
    return F.filter(F.split(canonical, " ", -1), lambda x: x != F.lit(""))


def shingles(tokens: Column) -> Column:
    """Set of runs of three consecutive tokens (or the whole token list when
    there are fewer than three). Pass a column, not an expression: a lambda
    re-evaluates what it references for every element."""
    n = F.size(tokens)
    return F.when(n < 3, F.array(F.array_join(tokens, " "))).otherwise(
        F.array_distinct(
            F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.array_join(F.slice(tokens, i, 3), " "))
        )
    )


__all__ = [
    "canonical_sql",
    "first_word",
    "is_read_query",
    "placeholder_names",
    "referenced_tables",
    "shingles",
    "word_tokens",
    "strip_leading_comments",
]
