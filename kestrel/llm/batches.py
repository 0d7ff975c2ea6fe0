"""Small helpers for vectorised functions over batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_CHARS = 2_000_000


def text_slices(texts: Iterable[str | None], max_chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Consecutive runs of whole texts with about ``max_chars`` characters
    together, so that a worker's memory does not follow the batch size.  A null
    text counts as empty; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        text = text or ""
        if run and size + len(text) > max_chars:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def is_held_out(doc_id: Column | str) -> Column:
    """The quarter of the documents that no model learns from, chosen by id."""
    fold = F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"))
    return F.coalesce(fold % 4 == 2, F.lit(False))
