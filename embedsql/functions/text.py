"""Column expressions for plain text: white space, trimming, paths and names.

Everything here builds JVM-side expressions (no Python per row), so the
functions can be used inside any projection and stay within whole-stage
code generation where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space: the Unicode white space set used by
# common scripting languages (ASCII controls \t \n \v \f \r, the separators
# \x1c-\x1f, NEL \x85 and every space, line and paragraph separator).
WS = r"\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}"
WS_CLASS = f"[{WS}]"
# The same characters one by one, for trimming, which looks only at the ends.
WS_CHARS = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# A Unicode "word" character: letters, numbers and the underscore.
WORD = r"\p{L}\p{N}_"


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Interpreted expressions (higher-order functions) get no common
    subexpression elimination, so an expensive value used several times in
    one expression would otherwise be computed once per use.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def lit_re(pattern: str) -> Column:
    """A regular expression as a literal column (avoids SQL escaping rules)."""
    return F.lit(pattern)


def strip_ws(col: Column) -> Column:
    """Remove white space of any kind at both ends."""
    return F.btrim(col, F.lit(WS_CHARS))


def lstrip_ws(col: Column) -> Column:
    return F.ltrim(col, F.lit(WS_CHARS))


def rstrip_ws(col: Column) -> Column:
    return F.rtrim(col, F.lit(WS_CHARS))


def normalize_newlines(col: Column) -> Column:
    """CRLF and lone CR become LF."""
    return F.regexp_replace(col, lit_re("\r\n?"), F.lit("\n"))


def path_parts(path: Column) -> Column:
    """Path components; arrays of strings compare component by component in
    code-point order, which is the order used to pick the first file."""
    return F.split(path, "/", -1)


def file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/", -1), -1)


def dir_prefix(parts: Column, n: Column) -> Column:
    """The directory made of the first ``n`` components ('' for n = 0)."""
    return F.array_join(F.slice(parts, F.lit(1), n), "/")


def parent_dir(path: Column) -> Column:
    """Everything before the last '/', or '' for a top-level name."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def dir_indexes(parts: Column) -> Column:
    """1-based indexes of the directory components of a file path: 1..n-1."""
    n = F.size(parts)
    return F.when(n >= 2, F.sequence(F.lit(1), n - 1)).otherwise(
        F.array().cast("array<int>")
    )


def stem_of(name: Column) -> Column:
    """The file name without its last suffix ('.tmdl' gives '')."""
    return F.regexp_replace(name, r"\.[^.]*$", "")


def suffix_of(name: Column) -> Column:
    """The last suffix with its dot, lower-cased ('' when there is none)."""
    return F.lower(F.regexp_extract(name, r"(\.[^.]*)$", 1))


def export_sql_file(stem: Column) -> Column:
    """The query file name a model file exports to: the stem lower-cased,
    each run of characters other than Unicode letters, numbers and ``_``
    turned into one ``_``, outer ``_`` removed, plus ``.sql``."""
    s = F.regexp_replace(F.lower(stem), lit_re(f"[^{WORD}]+"), F.lit("_"))
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.concat(s, F.lit(".sql"))


def name_key(name: Column) -> Column:
    """The normalised name used to pair query files with model objects:
    lower-case, trim, drop one trailing ``_<digits>``, turn runs outside
    ``[a-z0-9]`` into ``_`` and trim ``_``."""
    s = strip_ws(F.lower(name))
    s = F.regexp_replace(s, lit_re(r"_\p{Nd}+\z"), F.lit(""))
    s = F.regexp_replace(s, r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")
