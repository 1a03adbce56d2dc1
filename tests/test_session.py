"""Tests for the library's default Spark settings, which user configuration can override."""

from __future__ import annotations

from tableferry.session import set_defaults, session_defaults

CHOSEN = "spark.sql.files.openCostInBytes"
OPEN = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_defaults_apply_per_block_or_session_without_overriding_user_settings(spark):
    session = spark.newSession()
    defaults = {CHOSEN: 2048, OPEN: 4096}
    session.conf.set(CHOSEN, 1024)

    def get_settings() -> list[str | None]:
        return [session.conf.get(key, None) for key in defaults]

    with session_defaults(session, defaults):
        assert get_settings() == ["1024", "4096"]
    assert get_settings() == ["1024", None]
    set_defaults(session, defaults)
    assert get_settings() == ["1024", "4096"]
