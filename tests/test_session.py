"""Test that default Spark settings never override user-configured values."""

from tillstar.session import build_session, default_settings

CHOSEN = "spark.sql.codegen.hugeMethodLimit"
OPEN = "spark.sql.files.minPartitionNum"


def test_build_session_preserves_user_setting(spark, configure):
    configure({CHOSEN: "9000"})
    assert build_session().conf.get(CHOSEN) == "9000"


def test_default_settings_are_reverted_on_context_exit(spark, configure):
    configure({CHOSEN: "9000"})
    with default_settings(spark, {CHOSEN: "1", OPEN: "3"}):
        assert (spark.conf.get(CHOSEN), spark.conf.get(OPEN)) == ("9000", "3")
    assert (spark.conf.get(CHOSEN), spark.conf.get(OPEN, None)) == ("9000", None)
