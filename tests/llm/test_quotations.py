import pytest

from civitas.llm.quotations import link_quotations

# Made-up mails for this test.
MAILS = [
    (10, 1, "a", "Shall we meet on Tuesday at noon?\n\nBring the green folder with you."),
    (11, 2, "a", "Tuesday is fine for me, see you there.\n\nOn Monday Ann wrote:\n> Shall we  MEET on\n> Tuesday at noon?"),
    (12, 3, "a", "> Tuesday is fine for me, see you there.\n>> Bring the green folder with you.\nGood, the folder is packed.\r\n"),
    (13, 4, "a", "Which folder do you mean exactly?\n> > Shall we meet on Tuesday at noon?"),
    (14, 5, "a", "> a text that nobody ever wrote before\nI am quoting from memory here."),
    (15, 6, "b", "Shall we meet on Tuesday at noon?"),
    (16, 7, "b", "> Shall we meet on Tuesday at noon?\nNo, another week would suit me better."),
    (17, 8, "a", None), (18, 9, "a", ""), (19, None, "a", "> Shall we meet on Tuesday at noon?\nlate"),
    (11, 2, "a", "Tuesday is fine for me, see you there.\n\nOn Monday Ann wrote:\n> Shall we  MEET on\n> Tuesday at noon?"),
    (20, 10, "a", "word " * 40_000 + "\n> Which folder do you mean exactly?"),
]


@pytest.fixture(scope="module")
def mails(spark):
    rows = [(*m, "x", 1) for m in MAILS]
    return spark.createDataFrame(rows, "message_id long, sent int, list string, text string, hash string, reply_to int").repartition(4)


def test_replies_and_conversations(spark, mails):
    out = link_quotations(spark, mails, within=["list"])
    assert out.columns == ["message_id", "sent", "list", "text", "hash", "reply_to", "conversation_id"]
    rows = out.collect()
    assert len(rows) == len(MAILS)
    links = {r.message_id: (r.reply_to, r.conversation_id) for r in rows}
    assert links == {10: (None, 10), 11: (10, 10), 12: (11, 10), 13: (10, 10), 14: (None, 14), 15: (None, 15), 16: (15, 15),
                     17: (None, 17), 18: (None, 18), 19: (None, 19), 20: (13, 10)}
    texts = {r.message_id: r.text for r in rows}
    assert texts[11] == "Tuesday is fine for me, see you there." and texts[12] == "Good, the folder is packed."
    assert texts[17] is None and texts[18] == ""
    first = [r.message_id for r in rows if r.conversation_id == 10]
    assert first == [10, 11, 11, 12, 13, 20]


def test_without_scope_the_first_holder_is_the_original(spark, mails):
    links = {r.message_id: r.reply_to for r in link_quotations(spark, mails).collect()}
    assert links[16] == 10


def test_replies_to_short_messages(spark):
    # Made-up chat for this test.
    chat = [(1, 1, "c", "Tea?"), (2, 2, "c", "Yes, please.\n> Tea?"),
            (3, 3, "c", "Would you like some sugar in it as well?\n> Yes, please.\n>> Tea?"),
            (4, 4, "c", "Yes, please.\n> Would you like some sugar in it as well?\n>> Yes, please."),
            (5, 5, "c", "Here you are.\n> Yes, please.\n>> Would you like some sugar in it as well?"),
            (6, 6, "d", "> Yes, please.\nWhat was that about?"),
            (7, 7, "c", "It was good.\n> Yes, please.\n>\n> Would you like some sugar in it as well?")]
    df = spark.createDataFrame(chat, "message_id long, sent int, chat string, text string")
    links = {r.message_id: (r.reply_to, r.conversation_id) for r in link_quotations(spark, df, within=["chat"]).collect()}
    assert links == {1: (None, 1), 2: (1, 1), 3: (2, 1), 4: (3, 1), 5: (4, 1), 6: (None, 6), 7: (3, 1)}
    everywhere = {r.message_id: r.reply_to for r in link_quotations(spark, df).collect()}
    assert everywhere == {1: None, 2: None, 3: None, 4: 3, 5: 3, 6: None, 7: 3}


def test_replies_between_the_parts_of_a_paragraph(spark):
    # Made-up mails for this test.  The columns bear names that the library could use itself.
    mails = [(1, 1, "The train leaves at nine in the morning. We need three tickets for it.\nWho is going to buy them for all of us?"),
             (2, 2, "> The train leaves at nine in the morning.\nThat is too early.\n> We need three tickets for it.\nFour, I think."),
             (3, 3, "I can do it.\n> Who is going to buy them for all of us?"),
             (4, 4, "Thanks!\n> I can do it.\n>> Who is going to buy them for all of us?"),
             (5, 5, "> The train leaves at ten in the morning.\nNo, at nine.")]
    df = spark.createDataFrame([(*m, "x", "x", 7, 7) for m in mails],
                               "message_id long, sent int, text string, label string, answer string, node long, member long")
    out = link_quotations(spark, df)
    assert out.columns == [*df.columns, "reply_to", "conversation_id"]
    rows = {r.message_id: r for r in out.collect()}
    assert {i: r.reply_to for i, r in rows.items()} == {1: None, 2: 1, 3: 1, 4: 1, 5: None}
    assert rows[2].text == "That is too early.\nFour, I think." and rows[2].label == "x" and rows[2].member == 7


def test_one_id_with_two_texts(spark):
    # Made-up mails for this test.
    mails = [(1, 1, "The first text of this message."), (1, 2, "Another text under the same number."), (1, 1, None),
             (2, 3, "> The first text of this message.\nyes"), (3, 3, "> Another text under the same number.\nno")]
    for parts in (1, 4):
        df = spark.createDataFrame(mails, "message_id long, sent int, text string").repartition(parts)
        out = link_quotations(spark, df).collect()
        assert {r.message_id: r.reply_to for r in out} == {1: None, 2: 1, 3: None}
        assert len(out) == 5


def test_empty_table(spark, mails):
    assert link_quotations(spark, mails.limit(0)).count() == 0
