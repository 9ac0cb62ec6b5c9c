"""Test Python worker caching and memory release between tasks."""

from __future__ import annotations

import weakref
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa

from footfall.llm.tasks import map_chunks
from footfall.llm.tokens import BroadcastFile


class FakeTokenizer:
    """Tokenizer stub that reproduces the reference cycle between a tokenizer and its cache."""

    def __init__(self, content: bytes) -> None:
        self.cache = [self]


def run_task(spark, func) -> None:
    """Run one task in-process so that tests can inspect the state it retains."""
    batches = iter([pa.record_batch({"text": ["word"]})])
    fake_df = SimpleNamespace(
        sparkSession=spark, mapInArrow=lambda map_func, _: list(map_func(batches))
    )
    map_chunks(fake_df, func, "text string")


def test_vocabulary_is_cached_across_tasks_and_evicted_when_unused(
    spark, tmp_path: Path
):
    (tmp_path / "vocabulary").write_text("word")
    vocabulary = BroadcastFile.read(spark, f"{tmp_path}/vocabulary")
    tokenizer_refs = []

    def tokenize(chunk):
        tokenizer_refs.append(weakref.ref(vocabulary.opened(FakeTokenizer)))
        return chunk.columns

    run_task(spark, tokenize)
    run_task(spark, tokenize)
    assert tokenizer_refs[0]() is tokenizer_refs[1]() is not None
    run_task(spark, lambda chunk: chunk.columns)
    assert tokenizer_refs[0]() is None


def test_task_releases_unused_arrow_memory_on_completion(spark, monkeypatch):
    events = []
    pool = SimpleNamespace(release_unused=lambda: events.append("released"))
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    run_task(spark, lambda chunk: events.append("worked") or chunk.columns)
    assert events[0] == "worked" and events[-1] == "released"
