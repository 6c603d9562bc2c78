"""Check that these operators shuffle text only once when tables are too large to broadcast."""

import re

import pytest

from advertide.llm.chats import render_maximal
from advertide.llm.frames import read_corpus_table
from advertide.llm.queries import MIXTURE, SIMHASH
from advertide.session import session_settings
from tests.comparison import get_query_plan


@pytest.mark.parametrize(
    ("operator", "table"),
    [
        (SIMHASH.drop_duplicates, "documents"),
        (MIXTURE.mix, "documents"),
        (render_maximal, "conversations"),
    ],
)
def test_texts_are_shuffled_once(spark, samples, operator, table):
    result_df = operator(read_corpus_table(spark, f"{samples}/sf0.001", table))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        exchange_inputs = re.findall(
            r"\) Exchange\nInput .*", get_query_plan(result_df, "formatted")
        )
    assert (
        sum(bool(re.search(r"\b(text|buf)#", columns)) for columns in exchange_inputs)
        == 1
    )
