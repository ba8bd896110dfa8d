"""Fault injection that simulates a job crash while publishing a table version."""

from contextlib import contextmanager
from unittest.mock import patch

from blotter.sources.storage import Folder


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopping(table, version, published=False):
    """Crash after writing a version's rows: before publishing it, or after if ``published``."""
    original_publish = Folder.publish_text

    def publish_with_crash(folder, name, text):
        should_crash = folder.path.endswith(table) and name.endswith(
            f"{version:010d}.json"
        )
        if published or not should_crash:
            original_publish(folder, name, text)
        if should_crash:
            raise SimulatedCrash("stopped by the test")

    with patch.object(Folder, "publish_text", publish_with_crash):
        yield
