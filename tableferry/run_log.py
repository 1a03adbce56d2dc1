"""Job logging. The log analysis queries depend on the format and messages defined here."""

from __future__ import annotations

import logging
import sys
import time
import traceback
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

# Delimiter between the fields of a log line: timestamp, level, logger and message.
SEPARATOR = " | "
LINE_FORMAT = "%(asctime)s | %(levelname)s | %(name)s | %(message)s"

# Message prefixes that mark the stages of a run. Any details follow after a colon.
READING = "Reading source"
ROWS_WRITTEN = "Rows written"
FINISHED = "Run finished"

log = logging.getLogger("tableferry")


def configure(level: str = "INFO", log_file: str | None = None) -> None:
    """Configure logging to stdout with UTC timestamps, optionally also appending to a file."""
    formatter = logging.Formatter(LINE_FORMAT)
    formatter.converter = time.gmtime
    log.setLevel(level)
    file_handlers = (
        [logging.FileHandler(log_file, encoding="utf-8")] if log_file else []
    )
    for handler in [logging.StreamHandler(sys.stdout), *file_handlers]:
        handler.setFormatter(formatter)
        log.addHandler(handler)


def redact(text: str, secrets: Iterable[str]) -> str:
    """Return the text with every secret masked."""
    for secret in sorted(secrets, key=len, reverse=True):
        text = text.replace(secret, "***")
    return text


@contextmanager
def logged_run(source_name: str, secrets: Iterable[str] = ()) -> Iterator[None]:
    """Log a run's start and end. On error, log the traceback with secrets redacted and re-raise."""
    log.info("%s: %s", READING, " ".join(source_name.split()))
    try:
        yield
    except Exception as error:
        summary = str(error).strip().partition("\n")[0]
        log.error(
            "%s",
            redact(
                f"Run failed: {summary}\n{traceback.format_exc().rstrip()}", secrets
            ),
        )
        raise
    log.info(FINISHED)
