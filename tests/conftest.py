import os
import time

import pytest

from postpulse.operators.words import Lexicon, StopWords
from postpulse.session import build_session
from postpulse.sources.folders import Folder
from tests import plain
from tests.support import make_df

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "postpulse-tests",
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use an unusual UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def lexicon_tables(spark):
    return (
        make_df(spark, "word string, valence double", *plain.VALENCES.items()),
        make_df(spark, "word string, kind string", *plain.MODIFIERS.items()),
    )


@pytest.fixture(scope="session")
def lexicon(lexicon_tables):
    return Lexicon(*lexicon_tables)


@pytest.fixture(scope="session")
def large_lexicon(spark, lexicon_tables):
    """The test lexicon extended with 60,000 positive words, slang0 to slang59999."""
    valences, modifiers = lexicon_tables
    return Lexicon(
        valences.union(spark.range(60_000).selectExpr("'slang' || id", "3D")), modifiers
    )


@pytest.fixture(scope="session")
def stop_words(spark):
    return StopWords(
        make_df(spark, "word string", *[(word,) for word in plain.STOP_WORDS])
    )
