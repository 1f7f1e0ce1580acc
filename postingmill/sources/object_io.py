"""File access from inside tasks, for the landing zone.

The module is shipped to executors by value, so it imports nothing from this package.
"""

import errno
import posixpath
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

Batches = Iterator[pa.RecordBatch]

LISTING_ARROW_SCHEMA = pa.schema(
    [
        ("object_key", pa.string()),
        ("is_folder", pa.bool_()),
        ("size_bytes", pa.int64()),
        ("last_modified", pa.timestamp("us")),
    ]
)

# The text that a task holds at a time. A batch ends with the object that reaches this size.
MAX_BATCH_BYTES = 4 << 20

_TEMP_FILE_SUFFIX = ".unfinished"
_ENTRIES_PER_BATCH = 10_000

# Hadoop's URI schemes that Arrow knows by another name.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# A key may have parts that no file can be named: "", "." and "..". Those get a leading percent
# sign, which also keeps every key inside the zone.
_RESERVED_NAME_PATTERN = re.compile(r"%*\.{0,2}")

# A key may also be the folder of another. So the files written here all end in ".json", if need
# be by this suffix, and a folder that would do so too gets a trailing percent sign.
_ESCAPE_SUFFIX = "%.json"
_FILE_LIKE_NAME_PATTERN = re.compile(r"(?s).*\.json%*")


def _escape_file_name(part: str) -> str:
    natural = part.endswith(".json") and not part.endswith(_ESCAPE_SUFFIX)
    return part if natural else part + _ESCAPE_SUFFIX


def _escape_folder_name(part: str) -> str:
    if _RESERVED_NAME_PATTERN.fullmatch(part):
        return f"%{part}"
    return f"{part}%" if _FILE_LIKE_NAME_PATTERN.fullmatch(part) else part


def _unescape_folder_name(name: str) -> str:
    if _RESERVED_NAME_PATTERN.fullmatch(name):
        return name[1:]
    return name.removesuffix("%") if _FILE_LIKE_NAME_PATTERN.fullmatch(name) else name


class _LandingZoneFileSystem:
    def __init__(self, root_uri: str):
        scheme, rest = root_uri.split(":", 1)
        self.system, root = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
        )
        self.root = root.rstrip("/")

    def path_of(self, key: str, is_folder: bool = False) -> str:
        *folders, last = key.split("/")
        name = _escape_folder_name(last) if is_folder else _escape_file_name(last)
        return "/".join([self.root, *map(_escape_folder_name, folders), name])

    def key_of(self, entry: fs.FileInfo) -> str:
        *folders, name = entry.path[len(self.root) + 1 :].split("/")
        last = (
            name.removesuffix(_ESCAPE_SUFFIX)
            if entry.is_file
            else _unescape_folder_name(name)
        )
        return "/".join([*map(_unescape_folder_name, folders), last])

    def entries(self, folder_key: str, recursive: bool) -> Iterator[dict]:
        folder = self.path_of(folder_key, is_folder=True)
        selector = fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
        for entry in self.system.get_file_info(selector):
            if not entry.is_file:
                yield {"object_key": self.key_of(entry), "is_folder": True}
            elif not (
                entry.base_name.startswith(".")
                and entry.path.endswith(_TEMP_FILE_SUFFIX)
            ):
                yield {
                    "object_key": self.key_of(entry),
                    "is_folder": False,
                    "size_bytes": entry.size,
                    "last_modified": entry.mtime_ns // 1000,
                }

    def read(self, key: str) -> bytes | None:
        """The object as written here, or else as another program wrote it, without the suffix."""
        if "\0" in key:
            return None
        path = self.path_of(key)
        content = self._read_file(path)
        if content is None and not key.endswith(".json"):
            return self._read_file(path.removesuffix(_ESCAPE_SUFFIX))
        return content

    def _read_file(self, path: str) -> bytes | None:
        try:
            with self.system.open_input_stream(path, compression=None) as stream:
                return stream.read()
        except OSError as error:
            # Any failure to read a file that is there has to fail the task, so that it is retried.
            if (
                error.errno != errno.ENAMETOOLONG
                and self.system.get_file_info(path).is_file
            ):
                raise
            return None

    def write(self, key: str, pieces: Iterable[str]) -> None:
        path = self.path_of(key)
        folder = posixpath.dirname(path)
        draft = f"{folder}/.{uuid4().hex}{_TEMP_FILE_SUFFIX}"
        self.system.create_dir(folder)
        with self.system.open_output_stream(
            draft, compression=None, buffer_size=1 << 16
        ) as stream:
            for piece in pieces:
                stream.write(piece.encode())
        self.system.move(draft, path)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def expand_folders(root_uri: str, recursive: bool, listing: Batches) -> Batches:
    """Replace each folder of a listing by what it holds."""
    zone = _LandingZoneFileSystem(root_uri)
    entries = (
        entry
        for row in _iter_rows(listing)
        for entry in (
            zone.entries(row["object_key"], recursive) if row["is_folder"] else [row]
        )
    )
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), LISTING_ARROW_SCHEMA)


def read_objects(root_uri: str, keys: Batches) -> Batches:
    """Append each object's bytes as ``content``, which is null if there is no such object."""
    zone = _LandingZoneFileSystem(root_uri)
    for batch in keys:
        contents, size = [], 0
        for end, key in enumerate(batch["object_key"].to_pylist(), 1):
            contents.append(zone.read(key))
            size += len(contents[-1] or b"")
            if size >= MAX_BATCH_BYTES or end == batch.num_rows:
                part = batch.slice(end - len(contents), len(contents))
                yield part.append_column("content", pa.array(contents, pa.binary()))
                contents, size = [], 0


def _iter_json_array_chunks(elements: Iterable[str]) -> Iterator[str]:
    yield "["
    for index, element in enumerate(elements):
        yield f",{element}" if index else element
    yield "]"


def _concat_texts_by_consecutive_key(texts: pa.RecordBatch) -> pa.RecordBatch:
    """One row for each run of equal keys, with its texts joined by commas."""
    runs = pc.run_end_encode(texts["object_key"])
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends])
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, texts["text"]), ",")
    return pa.record_batch({"object_key": runs.values, "text": joined})


def write_objects(root_uri: str, as_json_arrays: bool, texts: Batches) -> Batches:
    """Write one object for each run of rows with the same key, and yield how many there were."""
    zone = _LandingZoneFileSystem(root_uri)
    written = 0
    for key, rows in groupby(
        _iter_rows(map(_concat_texts_by_consecutive_key, texts)),
        itemgetter("object_key"),
    ):
        pieces = (row["text"] for row in rows)
        zone.write(key, _iter_json_array_chunks(pieces) if as_json_arrays else pieces)
        written += 1
    yield pa.record_batch({"objects": pa.array([written], pa.int64())})
