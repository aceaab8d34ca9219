"""Load settings from a ``.env`` file, for deployments that do not set them in the environment."""

import os
import re
from collections.abc import MutableMapping
from pathlib import Path

_ASSIGNMENT = re.compile(
    r"""\s*(?:export\s+)?(?P<name>\w+)\s*=
        (?:\s*"(?P<double>[^"]*)"|\s*'(?P<single>[^']*)'|(?P<bare>.*?))
        (?:\s+\#.*)?\s*""",
    re.VERBOSE,
)


def load_env_file(path: str | Path, env: MutableMapping[str, str] = os.environ) -> None:
    """Load the file's ``NAME=value`` lines into ``env`` without overriding existing variables.

    Values may be quoted, ``#`` after a space starts a comment, and other lines are ignored.
    """
    matches = map(_ASSIGNMENT.fullmatch, Path(path).read_text("utf-8").splitlines())
    settings = {
        match["name"]: match["double"]
        or match["single"]
        or (match["bare"] or "").strip()
        for match in filter(None, matches)
    }
    for name, value in settings.items():
        env.setdefault(name, value)
