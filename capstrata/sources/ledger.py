"""A small crash-safe metadata store that is never left partially updated."""

import json
from contextlib import suppress
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import SparkSession

from capstrata.filesystem import exists, read_text, write_text


@dataclass(frozen=True)
class Ledger:
    """A JSON object written alternately to two files. The valid copy with the highest sequence number is current.

    This avoids atomic renames, which object stores lack, and does not accumulate old files.
    """

    spark: SparkSession
    folder: str

    def read(self) -> dict:
        """Return the content of the last completed write, or an empty dict if there is none."""
        return self._newest()[1]

    def write(self, content: dict) -> None:
        """Replace the content."""
        sequence_number = self._newest()[0] + 1
        write_text(
            self.spark,
            f"{self.folder}/{sequence_number % 2}",
            json.dumps([sequence_number, content]),
        )

    def _newest(self) -> tuple[int, dict]:
        copies = [(0, {})]
        for file in (f"{self.folder}/0", f"{self.folder}/1"):
            if exists(self.spark, file):
                with suppress(json.JSONDecodeError):
                    copies.append(tuple(json.loads(read_text(self.spark, file))))
        return max(copies, key=itemgetter(0))
