"""Column expressions over Power Query (M) text.

The M work is done with regular expressions, so it runs inside the JVM. One
expression finds all calls of a text and their arguments, and another splits
an argument into the pieces that ``&`` joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from embedsql.functions.text import WS, WS_CLASS, bind, lit_re, strip_ws

KEYWORD = "Value.NativeQuery"
KEYWORD_RE = r"Value\.NativeQuery"

# Brackets within brackets that one argument may hold.
DEEPEST = 50


def _brackets_re() -> str:
    """Balanced brackets of any kind with all they hold. Every repeat is
    possessive, so each character is read once and long texts need no deep
    stack."""
    group = r"(?!)"
    for _ in range(DEEPEST):
        group = rf'[(\[{{](?:[^"()\[\]{{}}]++|"[^"]*+"|{group})*+[)\]}}]'
    return group


BRACKETS_RE = _brackets_re()
# One call argument: strings, brackets and other text without a comma.
ARGUMENT_RE = rf'(?:[^"()\[\]{{}},]++|"[^"]*+"|{BRACKETS_RE})*+'
# A piece of an argument: string literals without a gap, which are one literal
# with escaped quotes, or an expression up to the next "&" outside strings and
# brackets. A bracket that nothing closes runs to the end.
PIECE_RE = (
    r'(?:"[^"]*+"?+)++'
    rf'|(?![&{WS}])(?:[^"()\[\]{{}}&]++|"[^"]*+"?+|{BRACKETS_RE}|[)\]}}]|[(\[{{][\s\S]*+)++'
)
# A literal that the end of the text cuts off.
UNTERMINATED_RE = r'^(?:"[^"]*+")*+"'

# A keyword and, looking ahead, 1: all up to the first comma of its call, and
# 2: the second argument. Both are empty where the call is incomplete. The
# search goes on after the keyword, so calls inside arguments are found too.
CALL_RE = rf"{KEYWORD_RE}(?:(?=([^(]*+\({ARGUMENT_RE},)({ARGUMENT_RE})[,)\]}}])|)"


def keyword_offsets(text: Column) -> Column:
    """1-based positions of the character right after each keyword
    occurrence, in text order (occurrences cannot overlap)."""
    k = len(KEYWORD)
    # A running sum over the pieces between keywords: the keyword after
    # piece i ends at len(piece_0..piece_i) + (i + 1) * len(keyword). The
    # last piece is followed by no keyword.
    return F.aggregate(
        F.split(text, KEYWORD_RE, -1),
        F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("offs")),
        lambda acc, p: F.struct(
            (acc.end + F.length(p) + F.lit(k)).alias("end"),
            F.concat(acc.offs, F.array(acc.end + F.length(p) + F.lit(k) + F.lit(1))).alias("offs"),
        ),
        lambda acc: F.slice(acc.offs, F.lit(1), F.size(acc.offs) - 1),
    )


def calls_in_text(text: Column) -> Column:
    """Every call of one text with the span of its second argument.

    Returns ``array<struct(call_no, arg_start, arg_len, m_arg, malformed)>``
    in text order. A keyword is a call if a ``(`` follows somewhere. The
    argument runs from after the first comma at level 1 to the next comma at
    level 1 or to the closer returning to level 0; ``()[]{}`` share one level
    and nothing inside strings counts. A call that the text cuts off, with one
    argument, or with more than DEEPEST nested brackets is malformed; its span
    and ``m_arg`` are null.

    The text is searched once for all calls, however many it holds.
    """
    last_open = F.length(text) - F.length(F.substring_index(text, "(", -1))
    found = F.struct(
        last_open.alias("last"),
        F.arrays_zip(
            keyword_offsets(text).alias("after"),
            F.regexp_extract_all(text, lit_re(CALL_RE), 1).alias("head"),
            F.regexp_extract_all(text, lit_re(CALL_RE), 2).alias("arg"),
        ).alias("calls"),
    )

    def build(c, k):
        whole = c.head != F.lit("")
        return F.struct(
            (k + 1).alias("call_no"),
            F.when(whole, c.after + F.length(c.head)).alias("arg_start"),
            F.when(whole, F.length(c.arg)).alias("arg_len"),
            F.when(whole, c.arg).alias("m_arg"),
            (~whole).alias("malformed"),
        )

    return bind(found, lambda f: F.transform(F.filter(f.calls, lambda c: c.after <= f.last), build))


def render_template(m_arg: Column) -> Column:
    """Render an M string expression as an SQL template.

    Returns ``struct(sql STRING, placeholders ARRAY<STRING>, bad BOOLEAN)``.
    White space and ``&`` between pieces are skipped; a string literal
    contributes its content; any other piece runs to the next ``&`` outside
    strings at bracket level 0 and contributes ``{{piece}}``. After joining,
    ``#(lf)``, ``#(cr)`` and ``#(tab)`` are decoded and the ends trimmed. An
    unterminated literal makes ``bad`` true and ``sql`` null.
    """

    def is_literal(piece):
        return piece.startswith('"')

    def rendered(piece):
        literal = F.replace(F.substring(piece, F.lit(2), F.length(piece) - 2), F.lit('""'), F.lit('"'))
        return F.when(is_literal(piece), literal).otherwise(F.concat(F.lit("{{"), strip_ws(piece), F.lit("}}")))

    def build(pieces):
        sql = F.array_join(F.transform(pieces, rendered), "")
        for escape, char in (("#(lf)", "\n"), ("#(cr)", "\r"), ("#(tab)", "\t")):
            sql = F.replace(sql, F.lit(escape), F.lit(char))
        return bind(
            F.exists(pieces, lambda p: p.rlike(UNTERMINATED_RE)),
            lambda bad: F.struct(
                F.when(~bad, strip_ws(sql)).alias("sql"),
                F.when(~bad, F.transform(F.filter(pieces, lambda p: ~is_literal(p)), strip_ws)).alias("placeholders"),
                bad.alias("bad"),
            ),
        )

    return bind(F.regexp_extract_all(m_arg, lit_re(PIECE_RE), 0), build)


def is_fenced_source(text: Column) -> Column:
    """True when the model writes its source as a fenced (```) block."""
    return text.rlike(f"(?i)source{WS_CLASS}*={WS_CLASS}*```")


# A placeholder naming an identifier, with optional spaces inside the braces.
IDENT_PLACEHOLDER_RE = r"^\{\{" + WS_CLASS + r"*([\p{L}_][\p{L}\p{N}_]*)" + WS_CLASS + r"*\}\}$"
TEXT_TOKEN_RE = IDENT_PLACEHOLDER_RE[1:-1].replace("(", "(?:") + r"|[^{]+|\{"


def encode_m_string(sql: Column, dynamic_pieces: Column, fenced: Column) -> Column:
    """Turn an SQL template back into an M string expression.

    Identifier placeholders, and placeholders whose trimmed inside is one of
    ``dynamic_pieces``, become ``" & piece & "``; every other ``"`` is
    doubled. Fenced style puts each line on its own line behind four tabs;
    inline style joins right-trimmed lines with ``#(lf)``. A final LF adds no
    empty line.
    """
    pieces = F.coalesce(dynamic_pieces, F.array().cast("array<string>"))
    # The model's own pieces may hold braces, so they are looked for literally.
    own = F.transform(
        pieces,
        lambda p: F.concat(
            F.lit(r"\{\{" + WS_CLASS + r"*\Q"), F.replace(p, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E" + WS_CLASS + r"*\}\}|")
        ),
    )
    tokens = F.regexp_extract_all(sql, F.concat(F.array_join(own, ""), F.lit(TEXT_TOKEN_RE)), F.lit(0))

    def enc(t):
        is_ph = t.startswith("{{") & t.endswith("}}") & (F.length(t) >= 4)
        ident = F.regexp_extract(t, IDENT_PLACEHOLDER_RE, 1)
        inner = strip_ws(F.substring(t, 3, F.length(t) - 4))
        return (
            F.when(is_ph & (ident != F.lit("")), F.concat(F.lit('" & '), ident, F.lit(' & "')))
            .when(is_ph & F.array_contains(pieces, inner), F.concat(F.lit('" & '), inner, F.lit(' & "')))
            .otherwise(F.replace(t, F.lit('"'), F.lit('""')))
        )

    def to_lines(body):
        trimmed_end = F.when(body.endswith("\n"), F.substring(body, 1, F.length(body) - 1)).otherwise(body)
        return F.when(body == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(trimmed_end, "\n", -1))

    tabs = "\t\t\t\t"

    def style(lines):
        fenced_expr = F.concat(
            F.lit('"\n'),
            F.array_join(F.transform(lines, lambda l: F.concat(F.lit(tabs), l)), "\n"),
            F.lit("\n" + tabs + '"'),
        )
        inline_expr = F.concat(
            F.lit('"#(lf)'),
            F.array_join(F.transform(lines, lambda l: F.regexp_replace(l, lit_re(f"{WS_CLASS}+\\z"), F.lit(""))), "#(lf)"),
            F.lit('#(lf)"'),
        )
        return F.when(fenced, fenced_expr).otherwise(inline_expr)

    return bind(bind(F.array_join(F.transform(tokens, enc), ""), to_lines), style)


def templates_in_text(text: Column) -> Column:
    """All calls of one text, parsed and rendered within the row.

    Returns ``array<struct(call_no, arg_start, arg_len, malformed, sql,
    placeholders)>`` in text order.
    """

    def rendered(call):
        def build(r):
            bad = call.malformed | F.coalesce(r.bad, F.lit(True))
            return F.struct(
                call.call_no.alias("call_no"),
                call.arg_start.alias("arg_start"),
                call.arg_len.alias("arg_len"),
                bad.alias("malformed"),
                F.when(~bad, r.sql).alias("sql"),
                F.when(~bad, r.placeholders).alias("placeholders"),
            )

        return bind(render_template(call.m_arg), build)

    return F.transform(calls_in_text(text), rendered)


def non_empty_templates(calls: Column) -> Column:
    """The calls of ``templates_in_text`` with a complete, non-empty template."""
    return F.filter(calls, lambda c: ~c.malformed & (c.sql != F.lit("")))
