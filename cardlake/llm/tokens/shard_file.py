"""The token shard file format. All numbers are little-endian.

====================  ===============================================================================
ids                   concatenated token ids of all documents, as 2- or 4-byte unsigned integers
boundaries            Elias-Fano: the start token offset of each document, plus the final end offset
document ids          Elias-Fano: each ``doc_id`` minus the first; documents with a null id come last
trailer               offsets of those two sections, the first ``doc_id``, the id width, magic bytes
====================  ===============================================================================

The token ids come first, so a training data loader can memory-map the file as a flat array.
"""

from __future__ import annotations

import struct
from bisect import bisect_left

import numpy as np
import pyarrow as pa

from cardlake.llm.support.batches import lengths_to_offsets
from cardlake.llm.tokens.elias_fano import EliasFano

_MAGIC = b"EFTOKEN1"
_TRAILER = struct.Struct("<QQqB8s")


class ShardWriter:
    """Streams documents to an open file. They must be added in ascending ``doc_id`` order."""

    def __init__(self, file: pa.NativeFile, id_width: int) -> None:
        self._file, self._id_width = file, id_width
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        self.n_documents = self.n_tokens = 0

    def add(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        flat_ids = token_ids.flatten().to_numpy()
        self._file.write(flat_ids.astype(f"<u{self._id_width}").tobytes())
        self._doc_ids.append(doc_ids.drop_null().to_numpy().astype(np.int64))
        self._lengths.append(token_ids.value_lengths().to_numpy())
        self.n_documents += len(token_ids)
        self.n_tokens += len(flat_ids)

    def finish(self) -> None:
        doc_ids = np.concatenate(self._doc_ids)
        first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
        boundaries = EliasFano.of(
            lengths_to_offsets(np.concatenate(self._lengths))
        ).to_bytes()
        doc_id_index = EliasFano.of((doc_ids - first_doc_id).view(np.uint64)).to_bytes()
        ids_end = self.n_tokens * self._id_width
        trailer = _TRAILER.pack(
            ids_end, ids_end + len(boundaries), first_doc_id, self._id_width, _MAGIC
        )
        self._file.write(boundaries + doc_id_index + trailer)


class ShardReader:
    """Provides random access to the documents in an open shard file. Only the index is held in memory."""

    def __init__(self, file: pa.NativeFile) -> None:
        trailer_offset = file.size() - _TRAILER.size
        trailer = (
            file.read_at(_TRAILER.size, trailer_offset) if trailer_offset >= 0 else b""
        )
        if not trailer.endswith(_MAGIC):
            raise ValueError("the file is no token shard, or it is cut off")
        boundaries_offset, doc_ids_offset, self._first_doc_id, self._id_width, _ = (
            _TRAILER.unpack(trailer)
        )
        self._file = file
        self.boundaries = EliasFano.from_bytes(
            file.read_at(doc_ids_offset - boundaries_offset, boundaries_offset)
        )
        self._names = EliasFano.from_bytes(
            file.read_at(trailer_offset - doc_ids_offset, doc_ids_offset)
        )

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def read(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the documents at indices ``[start, stop)`` and their boundaries within the shard."""
        boundaries = self.boundaries.between(start, stop + 1).astype(np.int64)
        start_byte, end_byte = (
            int(boundary) * self._id_width for boundary in boundaries[[0, -1]]
        )
        return (
            np.frombuffer(
                self._file.read_at(end_byte - start_byte, start_byte),
                f"<u{self._id_width}",
            ),
            boundaries,
        )

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        relative_ids = self._names.between(
            min(start, len(self._names)), min(stop, len(self._names))
        )
        doc_ids = pa.array(relative_ids.view(np.int64) + self._first_doc_id)
        return pa.concat_arrays(
            [doc_ids, pa.nulls(stop - start - len(relative_ids), pa.int64())]
        )

    def find(self, doc_id: int) -> np.ndarray | None:
        """Return the token ids of the first document with this ``doc_id``, or ``None`` if it is not in the shard."""
        index = bisect_left(self._names, doc_id - self._first_doc_id)
        found = (
            index < len(self._names)
            and self._names[index] == doc_id - self._first_doc_id
        )
        return self.read(index, index + 1)[0] if found else None
