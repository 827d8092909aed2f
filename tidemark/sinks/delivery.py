"""Hand finished profiles to a function of the user's, each exactly once.

A ledger folder holds one empty file per delivered profile, named for its
key.  A task looks there before each call and adds the file right after it.
So a run that was stopped, or a task that Spark starts again, goes on with
what is left.  Only a machine that dies within a call leaves open whether
that call had its effect; it is then made again, with the same
``delivery_id``, by which a receiver can tell repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

from pyarrow import fs
from pyspark.sql import DataFrame, Row


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI that every executor can reach, and the path on it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def delivery_id(key: tuple) -> str:
    """A name for a profile's key, the same on every run."""
    return sha256(repr(key).encode()).hexdigest()


def deliver_profiles(packed: DataFrame, receiver: Callable[[dict], None], ledger: str) -> None:
    """Call ``receiver`` once for each packed profile that ``ledger`` doesn't have yet.

    The receiver gets the whole profile as a dict: its key, ``metadata``, one
    entry per column in ``columns`` and its ``delivery_id``.  ``bucket_micros``
    holds the bucket's label in microseconds since 1970, as Python reads
    ``bucket_ts`` in the machine's own time zone.  Calls are made in Spark's
    tasks, many side by side.  If it raises, the run ends with
    that error, the profile counts as not delivered, and another call of this
    function continues.  Use one ledger for each receiver and set of profiles.
    """
    folder, root = open_folder(ledger)
    folder.create_dir(root, recursive=True)

    def hand_over(rows: Iterator[Row]) -> None:
        files, at = open_folder(ledger)
        for row in rows:
            profile = row.asDict(recursive=True)
            name = delivery_id((row.freq, row.bucket_micros, row.segment_name, tuple(row.segment_key)))
            entry = f"{at}/{name}"
            if files.get_file_info(entry).type != fs.FileType.NotFound:
                continue
            receiver(profile | {"delivery_id": name})
            files.open_output_stream(entry).close()

    packed.selectExpr("*", "unix_micros(bucket_ts) as bucket_micros").foreachPartition(hand_over)
