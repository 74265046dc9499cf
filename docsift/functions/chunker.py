"""Recursive character chunking of one text, the per-row helper behind chunk_sections.

A text is cut at the first separator of ``("\\n\\n", "\\n", " ", "")`` that it
contains; each separator stays at the start of the piece that follows it, and
``""`` cuts single characters.  Pieces shorter than ``chunk_size`` are packed
greedily into chunks; when the next piece would overflow, the chunk is emitted
and pieces are dropped from its front until what is left is at most
``chunk_overlap`` long and the next piece fits.  A piece of ``chunk_size`` or
more closes the current run and is cut again with the remaining separators.
Chunks are stripped of white space and empty ones dropped.  Lengths are counted
in code points.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

SEPARATORS = ("\n\n", "\n", " ", "")


def _pieces(text: str, sep: str) -> list[str]:
    if sep == "":
        return list(text)
    parts = text.split(sep)
    out = [parts[0]] + [sep + p for p in parts[1:]]
    return [p for p in out if p]


def _pack(pieces: Sequence[str], size: int, overlap: int) -> list[str]:
    chunks: list[str] = []
    run: list[str] = []
    total = 0
    for piece in pieces:
        n = len(piece)
        if total + n > size:
            if run:
                text = "".join(run).strip()
                if text:
                    chunks.append(text)
                while total > overlap or (total + n > size and total > 0):
                    total -= len(run[0])
                    run.pop(0)
        run.append(piece)
        total += n
    text = "".join(run).strip()
    if text:
        chunks.append(text)
    return chunks


def _split(text: str, size: int, overlap: int, separators: Sequence[str]) -> list[str]:
    sep, rest = separators[-1], ()
    for i, s in enumerate(separators):
        if s == "" or s in text:
            sep, rest = s, tuple(separators[i + 1:])
            break
    out: list[str] = []
    run: list[str] = []
    for piece in _pieces(text, sep):
        if len(piece) < size:
            run.append(piece)
            continue
        if run:
            out.extend(_pack(run, size, overlap))
            run = []
        if rest:
            out.extend(_split(piece, size, overlap, rest))
        else:
            out.append(piece)
    if run:
        out.extend(_pack(run, size, overlap))
    return out


def split_text(text: str | None, chunk_size: int = 500, chunk_overlap: int = 100,
               separators: Sequence[str] = SEPARATORS) -> list[str]:
    """Overlapping chunks of ``text`` of at most ``chunk_size`` code points."""
    if chunk_overlap > chunk_size:
        raise ValueError(f"chunk_overlap {chunk_overlap} is larger than chunk_size {chunk_size}")
    if not text:
        return []
    return _split(text, chunk_size, chunk_overlap, tuple(separators))


def _split_table(lines: Sequence[str], size: int) -> list[str]:
    header, rows = lines[0], lines[1:]
    if not rows:
        return [header]
    out, piece, length = [], [header], len(header)
    for row in rows:
        if len(piece) > 1 and length + 1 + len(row) > size:
            out.append("\n".join(piece))
            piece, length = [header], len(header)
        piece.append(row)
        length += 1 + len(row)
    return [*out, "\n".join(piece)]


def split_text_and_tables(text: str | None, chunk_size: int = 500,
                          chunk_overlap: int = 100) -> list[tuple[bool, str]]:
    """Chunks of ``text`` as ``(is_table, chunk)``, with the lines of tables kept whole.

    A table is a run of lines that each hold a tab.  Each of its chunks starts with its first
    line, the header, and holds at least one more line, even if that exceeds ``chunk_size``.
    Text between tables is cut by :func:`split_text`.
    """
    out: list[tuple[bool, str]] = []
    for is_table, run in groupby((text or "").split("\n"), lambda line: "\t" in line):
        lines = list(run)
        chunks = (_split_table(lines, chunk_size) if is_table
                  else split_text("\n".join(lines), chunk_size, chunk_overlap))
        out += [(is_table, c.strip()) for c in chunks if c.strip()]
    return out
