"""Text expressions: trimming, accent folding, label keys and CSV cell splitting.

Everything here returns a Spark ``Column`` built from JVM expressions, so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from cell edges: ASCII whitespace, no-break spaces and the BOM.
EDGE_CHARS = " \t\r\n\u000b\u000c\u00a0\u2007\u202f\ufeff"


def _accent_table() -> tuple[str, str]:
    """Map each precomposed Latin letter to its base letter.

    Built from the Unicode canonical decomposition (NFD) of the Latin-1,
    Latin Extended-A/B and Latin Extended Additional blocks: a letter is mapped
    when stripping its combining marks leaves exactly one other character.
    """
    src, dst = [], []
    for cp in [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if unicodedata.category(c) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def strip_edges(c: Column) -> Column:
    """Trim spaces, no-break spaces and BOMs from both ends (no regex involved)."""
    return F.btrim(c, F.lit(EDGE_CHARS))


def strip_left(c: Column) -> Column:
    """Trim spaces, no-break spaces and BOMs from the start."""
    return F.regexp_replace(c, r"^[\s\u00A0\u2007\u202F\uFEFF]+", "")


def blank_to_null(c: Column) -> Column:
    """Trimmed text, NULL when nothing is left."""
    t = strip_edges(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def remove_accents(c: Column) -> Column:
    """Drop accents: precomposed letters to their base, then combining marks."""
    return F.regexp_replace(F.translate(c, ACCENTED, UNACCENTED), r"\p{Mn}+", "")


def fold(c: Column) -> Column:
    """Trimmed, lower-cased and accent-free text, for matching labels."""
    return remove_accents(F.lower(strip_edges(c)))


def repair_encoding(c: Column) -> Column:
    """Text that was UTF-8 but had been read as Latin-1, read as UTF-8; other text as it is."""
    as_bytes = F.encode(F.when(c.rlike(r"^[\x00-\xFF]*$"), c), "ISO-8859-1")
    return F.coalesce(F.try_validate_utf8(as_bytes), c)


def label_key(c: Column) -> Column:
    """``fold`` with each run of non letters/digits turned into one '_', edges trimmed."""
    k = F.regexp_replace(fold(c), r"[^\p{L}\p{N}]+", "_")
    return F.regexp_replace(k, r"^_+|_+$", "")


def count_char(c: Column, ch: str) -> Column:
    """Number of occurrences of a single literal character."""
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def _raw_cell(sep: str) -> str:
    """Pattern of a separator and the cell after it, with its quotes."""
    return rf'{sep}("(?:[^"]++|"")*+"|[^{sep}]*+)'


def raw_cells(line: Column, sep: Column) -> Column:
    """Split a CSV line into raw cells, honouring '"' quoting, for ';' or ',' files.

    A cell that starts with '"' runs to its closing quote ('""' escapes a quote);
    other cells run to the next separator. Quotes are kept here; ``unquote``
    removes them. An empty line gives one empty cell.
    """
    # Every match consumes its leading separator (one is prepended for the first
    # cell), so an empty first cell is never a zero-length match that would make
    # the matcher skip the separator after it. Possessive loops keep long cells from
    # recursing once per character. Lines without a quote take the plain split.
    semi = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(_raw_cell(";")), 1)
    comma = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_raw_cell(",")), 1)
    quoted = line.contains('"')
    return (
        F.when(quoted & (sep == ","), comma).when(quoted, semi).when(sep == ",", F.split(line, ",", -1)).otherwise(F.split(line, ";", -1))
    )


def unquote(x: Column) -> Column:
    """Remove enclosing double quotes and undo '""' escapes."""
    quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    inner = F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(x)


def csv_cells(line: Column, sep: Column) -> Column:
    """Cells of a CSV line with quotes removed and spaces kept."""
    return F.transform(raw_cells(line, sep), unquote)


# A separator or quote with a space beside it, or a doubled quote: the line may have a cell to trim or to unescape.
_LOOSE = rf'[;,"](?:(?=[{EDGE_CHARS}])|(?<=[{EDGE_CHARS}][;,"]|""))'


def trimmed_cells(line: Column, sep: Column) -> Column:
    """Cells of a CSV line unquoted and trimmed; blank cells are ''.

    Few lines have anything to trim. In all others the split alone gives the cells, without their quotes, so that no cell
    is looked at by itself.
    """
    loose = F.concat(F.lit(";"), line, F.lit(";")).rlike(_LOOSE)

    def quoted_cells(s: str) -> Column:
        # Outside loose lines the quotes of a cell stay out of the group when the cell has both.
        bare = rf'{s}(?:"(?=[^"]*+"))?+((?<=")[^"]*+(?=")|[^{s}]*+)'
        return F.regexp_extract_all(F.concat(F.lit(s), line), F.when(loose, F.lit(_raw_cell(s))).otherwise(F.lit(bare)), 1)

    quoted = line.contains('"')
    cells = (
        F.when(quoted & (sep == ","), quoted_cells(","))
        .when(quoted, quoted_cells(";"))
        .when(sep == ",", F.split(line, ",", -1))
        .otherwise(F.split(line, ";", -1))
    )
    # The split is an array's only element, so that it is made once for both cases.
    tidy = lambda c: F.when(loose, F.transform(c, lambda x: strip_edges(unquote(strip_edges(x))))).otherwise(c)
    return F.transform(F.array(cells), tidy)[0]


def cell_at(cells: Column, position: Column) -> Column:
    """The cell of ``trimmed_cells`` at a 1-based position; NULL when it is blank or there is none."""
    return F.nullif(F.try_element_at(cells, position), F.lit(""))


def clean_cells(line: Column, sep: Column) -> Column:
    """Cells of a CSV line unquoted and trimmed; blank cells become NULL."""
    return F.transform(trimmed_cells(line, sep), lambda x: F.nullif(x, F.lit("")))


def clean_cell(raw: Column) -> Column:
    """One raw cell trimmed, unquoted and trimmed again; blank becomes NULL."""
    return F.nullif(strip_edges(unquote(strip_edges(raw))), F.lit(""))


def is_blank_line(line: Column, sep: Column) -> Column:
    """True when every cell of the line is blank: only separators, quotes and spaces."""
    return F.when(sep == ",", ~line.rlike(f'[^,"{EDGE_CHARS}]')).otherwise(~line.rlike(f'[^;"{EDGE_CHARS}]'))


def separator_of(header: Column) -> Column:
    """';' when the header has at least as many ';' as ',', else ','."""
    return F.when(count_char(header, ";") >= count_char(header, ","), F.lit(";")).otherwise(F.lit(","))


def path_segment(path: Column, index: int) -> Column:
    """1-based '/'-separated segment of a path, NULL when absent."""
    parts = F.split(path, "/")
    return F.when(F.size(parts) >= index, F.element_at(parts, index))


def file_name(path: Column) -> Column:
    """Last '/'-separated segment of a path."""
    return F.element_at(F.split(path, "/"), -1)
