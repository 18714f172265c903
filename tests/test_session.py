import pytest

from fairweather.session import defaults

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_defaults_apply_within_context_and_are_unset_on_error(spark):
    session = spark.newSession()
    with pytest.raises(ConnectionError), defaults(
        session, {SHUFFLE_CLEANUP_KEY: "true"}
    ):
        assert session.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
        raise ConnectionError("planned failure")
    assert session.conf.get(SHUFFLE_CLEANUP_KEY, None) is None


def test_defaults_do_not_override_explicit_session_config(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_KEY, "false")
    with defaults(session, {SHUFFLE_CLEANUP_KEY: "true"}):
        assert session.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
    assert session.conf.get(SHUFFLE_CLEANUP_KEY, None) == "false"


def test_overlapping_contexts_do_not_leak_config(spark):
    session = spark.newSession()
    contexts = [defaults(session, {SHUFFLE_CLEANUP_KEY: "true"}) for _ in range(2)]
    for context in contexts:
        context.__enter__()
    for context in contexts:
        context.__exit__(None, None, None)
    assert session.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
