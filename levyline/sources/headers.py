"""Map source column names to the standard names."""

import csv
import io
import re
import sys
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

from levyline.session import ship_module_to_executors

ship_module_to_executors(__name__)


def normalize_name(name: str) -> str:
    """Normalize a column name to snake_case: ``" Tax Paid (SGD)"`` becomes ``tax_paid_sgd``."""
    return "_".join(re.findall("[a-z0-9]+", name.lower()))


def standardize_names(names: Iterable[str], column_map: Mapping[str, str]) -> list[str]:
    """Normalize column names, then rename them using ``column_map`` (standard name -> source name)."""
    source_to_standard = {
        normalize_name(source_name): name
        for name, source_name in column_map.items()
        if source_name
    }
    return [source_to_standard.get(name, name) for name in map(normalize_name, names)]


def read_header(stream: BinaryIO, column_map: Mapping[str, str]) -> list[str]:
    """Return a CSV file's standardized header names, or an empty list if it has no rows."""
    return standardize_names(next(read_rows(stream), []), column_map)


def read_rows(stream: BinaryIO) -> Iterator[list[str]]:
    """Yield a CSV file's rows, header first, as lists of raw values. Blank lines are skipped."""
    csv.field_size_limit(sys.maxsize)
    with io.TextIOWrapper(
        stream, "utf-8-sig", errors="replace", newline=""
    ) as text_stream:
        yield from filter(None, csv.reader(text_stream))
