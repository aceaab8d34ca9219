"""Test the CLI's query listing and .env file loading."""

import os

import pytest
from waylake.catalog import all_queries
from waylake.cli import main
from waylake.env_file import load_env_file
from waylake.streaming.activity import VehicleSessions


def test_list_command_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


def test_env_file_sets_only_missing_variables(tmp_path):
    lines = [
        "# note",
        "A=1",
        " export B = 'x # y' # z",
        'C="p=q"',
        "D=a#b c # d",
        "E=",
        "F=f",
        "?",
    ]
    (tmp_path / ".env").write_text("\n".join([*lines, "A=2"]))
    env = {"F": "set before"}
    load_env_file(tmp_path / ".env", env)
    assert env == {
        "A": "2",
        "B": "x # y",
        "C": "p=q",
        "D": "a#b c",
        "E": "",
        "F": "set before",
    }
