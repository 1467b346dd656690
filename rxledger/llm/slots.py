"""Which hashes of a corpus may occur often, in memory that doesn't grow with it.

Hashes are counted by their first bits, in slots that others may share: a slot can count
too much, never too little. What every task gets is a bit for each slot. With more data
than MOST_PAGES allow for, more rare hashes pass; nothing frequent is ever lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxledger.llm import tables

#: Slots are counted in pages of 2 ** PAGE_BITS; at most MOST_PAGES, 128 MB of bits.
PAGE_BITS, MOST_PAGES = 20, 1 << 10
#: Hashes counted together before they leave a task.
BLOCK = 1 << 22

_PAGES = "page int, slots binary, times binary"


def slot_bits(size: int, each: int) -> int:
    """Bits of a slot number if ``size`` (say, bytes of text) has a slot for every ``each``."""
    return PAGE_BITS + min(size // (each << PAGE_BITS), MOST_PAGES - 1).bit_length()


def _pages(slots: list[np.ndarray]) -> pa.RecordBatch:
    slot, times = np.unique(np.concatenate(slots), return_counts=True)
    page, first = np.unique(slot >> PAGE_BITS, return_index=True)
    own = np.split(slot & ((1 << PAGE_BITS) - 1), first[1:]), np.split(times, first[1:])
    rows = (pa.array([x.astype(np.uint32).tobytes() for x in column[: len(page)]], pa.binary()) for column in own)
    return pa.RecordBatch.from_arrays([pa.array(page, pa.int32()), *rows], ["page", "slots", "times"])


def _frequent(least: int):
    def run(page: pa.Table) -> pa.Table:
        total = np.zeros(1 << PAGE_BITS)
        for slots, times in zip(page["slots"], page["times"], strict=True):
            total[np.frombuffer(slots.as_buffer(), np.uint32)] += np.frombuffer(times.as_buffer(), np.uint32)
        return pa.table({"page": page["page"][:1], "bits": [np.packbits(total >= least).tobytes()]})

    return run


def frequent_slots(docs: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int, least: int) -> bytes:
    """A bit for each slot, set if its hashes occur ``least`` times or more. ``hashes`` gives
    those of a batch of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, n = [], 0
        for batch in batches:
            for own in hashes(batch):
                slots.append((own >> np.uint64(64 - bits)).astype(np.uint32))
                n += len(own)
                if n >= BLOCK:
                    yield _pages(slots)
                    slots, n = [], 0
        if slots:
            yield _pages(slots)

    pages = docs.mapInArrow(run, _PAGES).groupBy("page").applyInArrow(_frequent(least), "page int, bits binary")
    marks, size = bytearray(1 << (bits - 3)), 1 << (PAGE_BITS - 3)
    for page in tables.saved(pages, "slots").toLocalIterator():  # saved: all pages are counted at once
        marks[page["page"] * size : (page["page"] + 1) * size] = page["bits"]
    return bytes(marks)


def is_marked(marks: bytes, hashes: np.ndarray) -> np.ndarray:
    """Whether the slot of each hash is set."""
    slot = hashes >> np.uint64(64 - (len(marks).bit_length() + 2))
    return (np.frombuffer(marks, np.uint8)[slot >> np.uint64(3)] >> (7 - (slot & np.uint64(7)).astype(np.uint8))) & 1 == 1
