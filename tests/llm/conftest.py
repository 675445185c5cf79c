"""Check in every corpus operator test that tasks don't need footwatch installed on executors."""

from __future__ import annotations

import io
import pickle

import pytest
from pyspark.serializers import CloudPickleSerializer


class ExecutorUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str) -> object:
        assert not module.startswith(
            "footwatch"
        ), f"a task would have to import {module}.{name}"
        # Stub these out: outside a task, they would overwrite a class's methods and look up a
        # broadcast variable.
        if name in ("_class_setstate", "_from_id"):
            return lambda *_: None
        return super().find_class(module, name)


@pytest.fixture(autouse=True)
def tasks_are_self_contained(monkeypatch: pytest.MonkeyPatch) -> None:
    original_dumps = CloudPickleSerializer.dumps

    def dumps_and_validate(serializer: CloudPickleSerializer, task: object) -> bytes:
        payload = original_dumps(serializer, task)
        ExecutorUnpickler(io.BytesIO(payload)).load()
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_and_validate)
