"""Operators must not require executors to be long-lived or to have the library installed."""

import inspect
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from rxtrends.llm import queries


def test_classes_unpickle_without_library_installed(tmp_path):
    modules = [
        module
        for name, module in sys.modules.items()
        if name.startswith("rxtrends.llm.")
    ]
    members = (
        member for m in modules for _, member in inspect.getmembers(m, inspect.isclass)
    )
    classes = [
        member for member in members if member.__module__.startswith("rxtrends.llm.")
    ]
    script = "import pickle, sys; sys.modules['rxtrends'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(classes)
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )
