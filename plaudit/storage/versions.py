"""Versioned outputs: each write adds a numbered folder instead of overwriting existing data.

A version is visible only once its ``_COMMITTED`` marker exists, which is written last. An
interrupted run therefore leaves earlier versions readable and is safe to retry.
Each output assumes a single writer at a time.
"""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from plaudit.storage.folders import Folder

FULL = "full"

_MERGED_PREFIX = "merged-"
_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(r"(\d{10})\.(.+)\.[0-9a-f]{8}")


@dataclass(frozen=True)
class Version:
    number: int
    kind: str
    folder: Folder

    @property
    def span(self) -> int:
        return (
            int(self.kind.removeprefix(_MERGED_PREFIX))
            if self.kind.startswith(_MERGED_PREFIX)
            else 1
        )


def merged_kind(span: int) -> str:
    """Return the kind label for a merged version covering ``span`` numbers, ending at its own.

    For the same version number, a wider span sorts later and so takes precedence.
    """
    return f"{_MERGED_PREFIX}{span:010d}"


def iter_committed_versions(
    root: Folder, up_to: int | None = None
) -> Iterator[Version]:
    """Yield committed versions, newest first, skipping those superseded by a merged version.

    A version number that was written more than once is yielded only once.
    """
    max_number = math.inf if up_to is None else up_to
    for name in reversed(root.names()):
        match = _VERSION_NAME_PATTERN.fullmatch(name)
        if match and int(match[1]) <= max_number and (root / name).has(_COMMIT_MARKER):
            version = Version(int(match[1]), match[2], root / name)
            max_number = version.number - version.span
            yield version


def get_latest_version(root: Folder) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""
    return next(iter_committed_versions(root), None)


def current_folder(root: Folder) -> Folder:
    """Return the folder of the latest committed version, or raise ``FileNotFoundError``."""
    version = get_latest_version(root)
    if version is None:
        raise FileNotFoundError(f"Nothing is stored under {root.path}")
    return version.folder


@contextmanager
def new_version(
    root: Folder, kind: str = FULL, number: int | None = None
) -> Iterator[Folder]:
    """Yield a new version folder and commit it if the block exits without an error."""
    if number is None:
        previous = get_latest_version(root)
        number = previous.number + 1 if previous else 0
    folder = root / f"{number:010d}.{kind}.{uuid4().hex[:8]}"
    yield folder
    folder.touch(_COMMIT_MARKER)
