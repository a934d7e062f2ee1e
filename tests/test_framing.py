"""Framing socket lines and splitting files of concatenated messages."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest

from sensorgraph.plans.sockets import longest_silences
from sensorgraph.sources.framing import connection_health, frame_lines, read_documents

T0 = dt.datetime(2025, 3, 1)
DOC = ['<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#">', "  <rdf:Description/>", "</rdf:RDF>"]


def lines_df(spark, conn_lines):
    data = [(c, i + 1, T0 + dt.timedelta(seconds=i), line) for c, lines in conn_lines.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "conn_id long, line_no long, arrived_at timestamp, line string")


def test_two_messages_and_a_truncated_third(spark):
    lines = DOC + [DOC[0] + "\r", "  </rdf:RDF>", "</rdf:RDF>\r"] + DOC[:2]
    got = frame_lines(lines_df(spark, {1: lines})).orderBy("msg_seq").collect()
    assert [(r["msg_seq"], r["first_line_no"], r["last_line_no"]) for r in got] == [(1, 1, 3), (2, 4, 6)]
    # The indented closing line does not end the second message, and no separator is added.
    assert got[1]["doc"] == DOC[0] + "  </rdf:RDF></rdf:RDF>"
    assert got[1]["arrived_at"] == T0 + dt.timedelta(seconds=5)


def test_connection_health(spark):
    lines = lines_df(spark, {1: DOC + DOC[:1], 2: DOC})
    conns = spark.createDataFrame(
        [(1, 10, T0, None, "a.invalid"), (2, 11, T0, T0, "b.invalid"), (3, 12, T0, T0, "c.invalid")],
        "conn_id long, home_id long, opened_at timestamp, closed_at timestamp, peer string",
    )
    got = {r["conn_id"]: (r["messages"], r["lines"], r["tail_lines"], r["dropped"]) for r in connection_health(lines, conns).collect()}
    assert got == {1: (1, 4, 1, True), 2: (1, 3, 0, False), 3: (0, 0, 0, False)}


def test_read_documents(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    text = "\n\n" + "\n".join(DOC) + "\n" + "\n".join(DOC[:2]) + "\n" + "\n".join(DOC) + "\n  </rdf:RDF>\n" + DOC[0][:20] + "\n"
    with open(os.path.join(folder, "day1.txt"), "w") as f:
        f.write(text)
    got = [(r["seq"], r["doc"]) for r in read_documents(spark, folder).orderBy("seq").collect()]
    whole = "\n".join(DOC)
    assert got == [
        (1, whole),
        (2, "\n".join(DOC[:2]) + "\n" + whole),  # a truncated message merges with the next one
        (3, "</rdf:RDF>"),  # an indented tag ends a piece too
        (4, DOC[0][:20]),  # the text after the last tag is a final piece
    ]


def test_file_ending_exactly_at_a_closing_tag(spark, scratch):
    folder = os.path.join(scratch, "exact")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("A</rdf:RDF>B</rdf:RDF>")
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8") as f:
        f.write("A</rdf:RDF>é B")
    got = {(os.path.basename(r["file"]), r["seq"], r["doc"]) for r in read_documents(spark, folder).collect()}
    assert got == {("a.txt", 1, "A</rdf:RDF>"), ("a.txt", 2, "B</rdf:RDF>"), ("b.txt", 1, "A</rdf:RDF>"), ("b.txt", 2, "é B")}


def test_compressed_file_is_refused(spark, scratch):
    with gzip.open(os.path.join(scratch, "day.txt.gz"), "wt") as f:
        f.write("A</rdf:RDF>B")
    with pytest.raises(Exception, match="Unpack this file first"):
        read_documents(spark, scratch).collect()


def test_longest_silence_and_reconnect(spark):
    def at(second):
        return dt.datetime(2024, 1, 1, 0, 0, second)

    messages = spark.createDataFrame([(1, 1, at(0)), (1, 2, at(5)), (1, 3, at(10)), (1, 4, at(11)), (2, 1, at(20)), (3, 1, at(30)), (3, 2, at(31))], "conn_id long, msg_seq long, arrived_at timestamp")
    conns = spark.createDataFrame([(1, 7, at(5)), (2, 7, at(20)), (3, 7, at(29)), (4, 8, at(50))], "conn_id long, home_id long, opened_at timestamp")
    found = {r["conn_id"]: (r["silence_s"], r["silence_end"], r["reconnected"], r["reconnected_at"]) for r in longest_silences(messages, conns).collect()}
    assert found == {1: (5.0, at(5), True, at(20)), 2: (None,) * 4, 3: (1.0, at(31), False, None), 4: (None,) * 4}


def test_texts_stay_where_they_are_read(spark, tmp_path):
    (tmp_path / "a.txt").write_text("\n".join(DOC))
    text = read_documents(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
