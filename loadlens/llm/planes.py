"""Shard file format: fixed-size blocks of token ids, each transposed into separately compressed planes.

A plane holds the same byte or bit of every id in a block. High planes are mostly zero and low planes are close to
random, so they compress better separately than interleaved. A file contains only zstandard frames, one per plane,
least significant first. The chunk index records each block's offset, allowing random access to any range of ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal, TypedDict

import numpy as np
import zstandard
from pyarrow import fs

PlaneKind = Literal["byte", "bit"]


class Chunk(TypedDict):
    """One block's entry in the chunk index."""

    offset: int
    n_ids: int
    plane_sizes: list[int]
    crc32: int


@dataclass(frozen=True)
class ShardLayout:
    """Ids are little-endian and ``id_bytes`` wide. Every block in a file except the last holds ``block_ids`` ids."""

    id_bytes: int
    planes: PlaneKind
    block_ids: int

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    def split(self, ids: np.ndarray) -> list[bytes]:
        planes = ids.view(np.uint8).reshape(-1, self.id_bytes).T
        if self.planes == "bit":
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return [plane.tobytes() for plane in planes]

    def join(self, planes: Sequence[bytes], n_ids: int) -> np.ndarray:
        stacked = np.frombuffer(b"".join(planes), np.uint8).reshape(len(planes), -1)
        if self.planes == "bit":
            stacked = np.packbits(
                np.unpackbits(stacked, axis=1, count=n_ids), axis=0, bitorder="little"
            )
        return np.frombuffer(stacked.T.tobytes(), self.dtype)


class ShardWriter:
    """Streams ids into a new file, buffering less than one block between writes."""

    def __init__(self, uri: str, layout: ShardLayout, level: int) -> None:
        file_system, path = _resolve_filesystem(uri)
        file_system.create_dir(path.rpartition("/")[0])
        self._stream = file_system.open_output_stream(path, compression=None)
        self._layout = layout
        self._compressor = zstandard.ZstdCompressor(level)
        self._waiting = np.empty(0, layout.dtype)
        self._chunks: list[Chunk] = []

    def write(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self._waiting, ids.astype(self._layout.dtype)])
        aligned_length = len(ids) - len(ids) % self._layout.block_ids
        for block in ids[:aligned_length].reshape(-1, self._layout.block_ids):
            self._write_block(block)
        self._waiting = ids[aligned_length:]

    def close(self) -> list[Chunk]:
        """Flush buffered ids, close the file and return its chunk index."""
        if len(self._waiting):
            self._write_block(self._waiting)
        self._stream.close()
        return self._chunks

    def _write_block(self, ids: np.ndarray) -> None:
        frames = [self._compressor.compress(plane) for plane in self._layout.split(ids)]
        sizes = [len(frame) for frame in frames]
        self._chunks.append(
            Chunk(
                offset=self._stream.tell(),
                n_ids=len(ids),
                plane_sizes=sizes,
                crc32=zlib.crc32(ids),
            )
        )
        self._stream.write(b"".join(frames))


def read_blocks(
    uri: str, layout: ShardLayout, chunks: Sequence[Chunk]
) -> Iterator[np.ndarray]:
    """Yield the ids in the given chunks without reading the rest of the file. A corrupt block raises an error."""
    file_system, path = _resolve_filesystem(uri)
    decompressor = zstandard.ZstdDecompressor()
    with file_system.open_input_file(path) as stream:
        for chunk in chunks:
            stream.seek(chunk["offset"])
            planes = [
                decompressor.decompress(stream.read(size))
                for size in chunk["plane_sizes"]
            ]
            ids = layout.join(planes, chunk["n_ids"])
            if zlib.crc32(ids) != chunk["crc32"]:
                raise OSError(
                    f"The block at byte {chunk['offset']} of {uri} is damaged"
                )
            yield ids


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a filesystem and path. Hadoop paths are not percent-encoded and use ``s3a`` for S3."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
