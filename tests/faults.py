"""Fault injection helpers that simulate process crashes and executor loss in a running job."""

import itertools
import threading
from contextlib import contextmanager, nullcontext
from unittest import mock

import pytest

from matchform.sources.filesystem import FileSystem

_stops = {}


@contextmanager
def stoppable_publishing():
    """Wrap every commit in the failure hook registered for its output directory, if any."""
    original_create_text = FileSystem.create_text

    def patched_create_text(fs, path, text):
        failure_hook = next(
            (hook for root, hook in list(_stops.items()) if path.startswith(root)),
            nullcontext,
        )
        with failure_hook():
            original_create_text(fs, path, text)

    with mock.patch.object(FileSystem, "create_text", patched_create_text):
        yield


@contextmanager
def stopped_at_publish(output, earlier: int = 0, just_after: bool = False):
    """Let ``earlier`` transactions commit, then fail just before or after the next commit."""
    call_counter = itertools.count()

    @contextmanager
    def failure_hook():
        should_succeed = next(call_counter) < earlier
        if should_succeed or just_after:
            yield
        if not should_succeed:
            raise RuntimeError("stopped by the test")

    _stops[f"{output}/"] = failure_hook
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            yield
    finally:
        del _stops[f"{output}/"]


@contextmanager
def losing_shuffle_output(spark, times: int, every: float):
    """Periodically unregister all shuffle output to simulate executor loss."""
    spark_env = spark.sparkContext._jsc.sc().env()
    host = spark_env.blockManager().blockManagerId().host()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(times):
            if stop_event.wait(every):
                return
            spark_env.mapOutputTracker().removeOutputsOnHost(host)

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
