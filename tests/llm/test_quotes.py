"""Replies that quote parts of messages. All messages are made up for the tests."""

from __future__ import annotations

from tripgrid.llm.quotes import link_quotes


def parents(spark, rows: list[tuple]) -> dict:
    return {r.message_id: r.parent_id for r in link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}


def test_replies_may_quote_parts(spark):
    first = "Shall we meet on Monday?\n\nBring the long report.\nAnd the short one."
    rows = [(1, first), (2, "Bring the long report."), (3, "> Shall we meet\n> on Monday?\nYes.\n> And the short one.\nWhy?"), (4, "> And the short one.\nDone"), (5, "> Why?\nBecause")]
    assert parents(spark, rows) == {1: None, 2: None, 3: 1, 4: 1, 5: 3}


def test_deeper_levels_tell_equal_words_apart(spark):
    # The two threads differ only in their first messages, three levels down.
    rows = [(1, "red"), (2, "blue"), (3, "> red\nwhy"), (4, "> blue\nwhy"), (5, ">> red\n> why\nso"), (6, ">> blue\n> why\nso")]
    rows += [(7, ">>> red\n>> why\n> so\nfine"), (8, ">>> blue\n>> why\n> so\nfine")]
    assert parents(spark, rows) == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: 4, 7: 5, 8: 6}


def test_common_lines_find_the_best_message(spark):
    # Forty messages share a line; most replies quote it with another line of theirs.
    rows = [(k, f"Thanks a lot!\n\nwords {k}\n\nmore") for k in range(40)]
    rows += [(100 + k, f"> Thanks a lot!\n> \n> words {k}\nanswer {k}") for k in range(40)] + [(200, "> Thanks a lot!\nWelcome")]
    assert parents(spark, rows) == {**{k: None for k in range(40)}, **{100 + k: k for k in range(40)}, 200: 0}
