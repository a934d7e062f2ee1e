"""Messages read by Spark alone mean what the general parser makes of them. All messages are made up, many of them corrupted on purpose."""

from __future__ import annotations

import random
import re

from sensorgraph.operators import rdfxml
from sensorgraph.operators.ingest import parse_documents
from sensorgraph.operators.plain_messages import with_plain_fields

PLAIN = """<rdf:RDF
    xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#"
    xmlns:p="http://hem.org/predicate#"><rdf:Description rdf:about="http://hem.org/room#a"><p:hasSensor rdf:resource="http://hem.org/sensor#s"/></rdf:Description><rdf:Description rdf:about="http://hem.org/sensor#s"><p:valueType>PM10</p:valueType><p:hasValue rdf:datatype="http://www.w3.org/2001/XMLSchema#double"> 8.5</p:hasValue><p:samplingTime>2025-03-01T00:00:00Z</p:samplingTime></rdf:Description></rdf:RDF>"""
PIECES = [*"abcz0189XY-._~#;", *"&<>\"'/ \t\r\n\x01\x0b\\$é=:", "", "&amp;", "<!-- -->", "]]>", "\x01" * 9, ' xml:lang="en"', ' xml:base="http://a/"', "p", "rdf", "xmlns", ">>", "<p:note/>"]


def expected(doc):
    try:
        found = rdfxml.triples(doc, "7")
    except rdfxml.NotRdfXml:
        return False, [], []
    return True, found, rdfxml.sensors(found)


def test_equals_the_general_parser(spark):
    rng = random.Random(31)
    docs = [PLAIN, "", "\x01", "\x01" * 9, *(re.sub(r"\bp(?=:|=)", name, PLAIN) for name in ("j.0", "xmlp", "rdf")), "\ufeff" + PLAIN]
    docs += ['<?xml version="1.0" encoding="UTF-8"?>\r\n' + PLAIN, PLAIN.replace("><", ">\r\n\t<") + "\n", PLAIN.replace("sensor#s", "room#a"), PLAIN * 2]
    for _ in range(4000):
        at = rng.randrange(len(PLAIN) + 1)
        docs.append(PLAIN[:at] + rng.choice(PIECES) + PLAIN[at + rng.choice([0, 0, 1, 1, 5]) :])
    rows = spark.createDataFrame([(7, i, d) for i, d in enumerate(docs)], "msg_id long, i int, doc string").repartition(4)
    found = {r["i"]: r for r in parse_documents(rows).collect()}
    for i, doc in enumerate(docs):
        ok, triples, sensors = expected(doc)
        assert found[i]["parsed"] == ok, doc
        assert [tuple(t) for t in found[i]["triples"]] == triples, doc
        assert [tuple(s) for s in found[i]["sensors"]] == sensors, doc
    plain = with_plain_fields(rows).where("_fields is not null")
    assert {0, 4, 8, 9, 10} <= {r["i"] for r in plain.collect()} and 300 < plain.count() < 3500


def test_null_text_and_extra_columns(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, PLAIN, None)], "msg_id long, doc string, sensor_note string")
    found = parse_documents(rows, keep_doc=False).orderBy("msg_id").collect()
    assert [(r["parsed"], len(r["triples"]), len(r["sensors"]), r["sensor_note"]) for r in found] == [(False, 0, 0, "x"), (True, 4, 1, None)]


def test_many_sensors_in_one_message(spark):
    n = 300
    body = "".join('<rdf:Description rdf:about="http://a/s%d"><p:valueType>temp</p:valueType><p:hasValue>%d</p:hasValue></rdf:Description>' % (i, i) for i in range(n))
    doc = PLAIN.replace("</rdf:RDF>", body + "</rdf:RDF>")
    row = parse_documents(spark.createDataFrame([(1, doc)], "msg_id long, doc string")).first()
    assert len(row["sensors"]) == n + 1 and row["sensors"][5]["values"] == ["4"]
