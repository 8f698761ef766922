"""List columns stored as text: ", "-joined lists and list literals like ['a', 'b'].

In a literal every element stands in single quotes, or in double quotes if it holds an
apostrophe. Backslash escapes keep quote marks, backslashes and line breaks apart from the
literal's own, so any list of texts comes back as it was written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ", "

# Escapes of a literal. Halves of surrogate pairs and numbers beyond Unicode are no characters.
_ESCAPE = (r"""\\(?:[\\'"nrt]|x[0-9a-fA-F]{2}|u(?![dD][89a-fA-F])[0-9a-fA-F]{4}"""
           r"""|U(?!0000[dD][89a-fA-F])(?:000[0-9a-fA-F]|0010)[0-9a-fA-F]{4})""")
_IN_SINGLE = rf"'(?:[^'\\]++|{_ESCAPE})*+'"
_IN_DOUBLE = rf""""(?:[^"'\\]++|{_ESCAPE})*+'(?:[^"\\]++|{_ESCAPE})*+\""""
_ELEMENT = rf"(?:{_IN_SINGLE}|{_IN_DOUBLE})"
_LITERAL = rf"\A\[(?:{_ELEMENT}(?:, {_ELEMENT})*+)?\]\z"


def split_joined(text: Column, separator: str = SEPARATOR) -> Column:
    """Split on the exact separator, keeping empty pieces; null or empty text gives []."""
    return F.when(
        text.isNull() | (text == ""), F.array().cast("array<string>")
    ).otherwise(F.split(text, F.lit(_regex_quote(separator)), -1))


def is_list_literal(text: Column) -> Column:
    """Whether the whole text is one well-formed list literal."""
    return text.startswith("[") & text.rlike(_LITERAL)


def _unescaped(text: Column) -> Column:
    """The text that the inside of a quoted element stands for."""
    pieces = F.regexp_extract_all(text, F.lit(rf"{_ESCAPE}|[^\\]++"), F.lit(0))

    def plain(piece: Column) -> Column:
        code = F.lpad(F.substring(piece, 3, 8), 8, "0")
        return (
            F.when(~piece.startswith("\\"), piece)
            .when(piece.rlike(r"^\\[xuU]"), F.decode(F.unhex(code), "UTF-32"))
            .otherwise(F.translate(F.substring(piece, 2, 1), "nrt", "\n\r\t"))
        )

    return F.when(F.contains(text, F.lit("\\")), F.array_join(F.transform(pieces, plain), "")).otherwise(text)


def literal_elements(text: Column) -> Column:
    """The elements of a text that ``is_list_literal``."""
    quoted = F.regexp_extract_all(text, F.lit(_ELEMENT), F.lit(0))
    return F.transform(quoted, lambda q: _unescaped(F.substring(q, F.lit(2), F.length(q) - 2)))


def parse_list_text(text: Column) -> Column:
    """Array from catalog list text.

    Null or empty gives an empty array and a list literal its elements. Other text in brackets
    gives what stands in quotes; anything else is split on ", " keeping empty pieces.
    """
    quoted = F.regexp_extract_all(text, F.lit(r"""'[^']*'|"[^"]*\""""), F.lit(0))
    loose = F.transform(quoted, lambda q: F.substring(q, F.lit(2), F.length(q) - 2))
    return (
        F.when(is_list_literal(text), literal_elements(text))
        .when(text.startswith("[") & text.endswith("]"), loose)
        .otherwise(split_joined(text))
    )


def join_list(values: Column, separator: str = SEPARATOR) -> Column:
    """Join an array into list text; null stays null."""
    return F.array_join(values, separator)


def list_literal(values: Column) -> Column:
    """The array as a list literal, which ``parse_list_text`` reads back exactly."""
    def quoted(value: Column) -> Column:
        text = F.replace(value, F.lit("\\"), F.lit("\\\\"))
        for char, escape in (("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
            text = F.replace(text, F.lit(char), F.lit(escape))
        return F.when(
            F.contains(value, F.lit("'")),
            F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('\\"')), F.lit('"')),
        ).otherwise(F.concat(F.lit("'"), text, F.lit("'")))

    return F.concat(F.lit("["), F.array_join(F.transform(values, quoted), ", "), F.lit("]"))


def stored_list(values: Column) -> Column:
    """The array joined by ", " if that reads back as the same list, else as a list literal."""
    joined = join_list(values)
    return F.when(parse_list_text(joined) == values, joined).otherwise(list_literal(values))


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
