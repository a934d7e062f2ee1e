"""RDF/XML to triples: spellings that must give the same graph, and documents that must fail."""

from __future__ import annotations

import pytest

from sensorgraph.operators.rdfxml import NotRdfXml, triples
from sensorgraph.vocab import P, RDF, XSD

XSD_STRING = XSD + "string"
HEAD = '<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns:p="http://hem.org/predicate#">'

PLAIN = """<rdf:RDF
    xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#"
    xmlns:p="http://hem.org/predicate#">
  <rdf:Description rdf:about="http://hem.org/room#bedroom_1">
    <p:hasSensor rdf:resource="http://hem.org/sensor#s1"/>
  </rdf:Description>
  <rdf:Description rdf:about="http://hem.org/sensor#s1">
    <p:valueType>PM2p5</p:valueType>
    <p:hasValue>83.0</p:hasValue>
    <p:samplingTime>2024-01-01T00:00:01Z</p:samplingTime>
  </rdf:Description>
</rdf:RDF>"""

EXPECTED = {
    ("http://hem.org/room#bedroom_1", P + "hasSensor", "http://hem.org/sensor#s1", "iri", None, None),
    ("http://hem.org/sensor#s1", P + "valueType", "PM2p5", "literal", XSD_STRING, None),
    ("http://hem.org/sensor#s1", P + "hasValue", "83.0", "literal", XSD_STRING, None),
    ("http://hem.org/sensor#s1", P + "samplingTime", "2024-01-01T00:00:01Z", "literal", XSD_STRING, None),
}


def test_plain_message_gives_four_triples():
    assert set(triples(PLAIN, "1")) == EXPECTED


def test_other_prefix_and_nesting_give_the_same_triples():
    nested = """<?xml version="1.0" encoding="UTF-8"?>
<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns:j.0="http://hem.org/predicate#">
  <rdf:Description rdf:about="http://hem.org/room#bedroom_1">
    <j.0:hasSensor>
      <rdf:Description rdf:about="http://hem.org/sensor#s1">
        <j.0:valueType>PM2p5</j.0:valueType>
        <j.0:hasValue>83.0</j.0:hasValue>
        <j.0:samplingTime>2024-01-01T00:00:01Z</j.0:samplingTime>
      </rdf:Description>
    </j.0:hasSensor>
  </rdf:Description>
</rdf:RDF>"""
    assert set(triples(nested, "1")) == EXPECTED


def test_property_attributes_and_surrounding_blank_lines():
    attrs = "\n\n" + HEAD + (
        '<rdf:Description rdf:about="http://hem.org/room#bedroom_1"><p:hasSensor rdf:resource="http://hem.org/sensor#s1"/>'
        '</rdf:Description><rdf:Description rdf:about="http://hem.org/sensor#s1" p:valueType="PM2p5" p:hasValue="83.0" '
        'p:samplingTime="2024-01-01T00:00:01Z"/></rdf:RDF>\r\n\n'
    )
    assert set(triples(attrs, "1")) == EXPECTED


def test_typed_and_tagged_literals():
    doc = HEAD + (
        '<rdf:Description rdf:about="http://hem.org/sensor#s1">'
        '<p:hasValue rdf:datatype="http://www.w3.org/2001/XMLSchema#double"> 1.2E-02 </p:hasValue>'
        '<p:note xml:lang="de">Lüftung 🌫</p:note></rdf:Description></rdf:RDF>'
    )
    got = set(triples(doc, "7"))
    assert ("http://hem.org/sensor#s1", P + "hasValue", " 1.2E-02 ", "literal", XSD + "double", None) in got
    assert ("http://hem.org/sensor#s1", P + "note", "Lüftung 🌫", "literal", None, "de") in got


def test_blank_nodes_are_scoped_by_message():
    doc = HEAD + (
        '<rdf:Description rdf:about="http://hem.org/room#a"><p:hasSensor rdf:nodeID="A0"/></rdf:Description>'
        '<rdf:Description rdf:nodeID="A0"><p:valueType>temp</p:valueType></rdf:Description></rdf:RDF>'
    )
    first, second = set(triples(doc, "1")), set(triples(doc, "2"))
    assert ("http://hem.org/room#a", P + "hasSensor", "_:1:A0", "bnode", None, None) in first
    assert ("_:2:A0", P + "valueType", "temp", "literal", XSD_STRING, None) in second
    assert not first & second


def test_parse_types_list_items_and_typed_nodes():
    doc = HEAD + (
        '<p:Room rdf:about="http://hem.org/room#a">'
        '<p:maintenance rdf:parseType="Resource"><p:note>ok</p:note></p:maintenance>'
        '<p:sensors rdf:parseType="Collection"><rdf:Description rdf:about="http://x/1"/></p:sensors>'
        "</p:Room><rdf:Bag rdf:about=\"http://x/bag\"><rdf:li>one</rdf:li><rdf:li>two</rdf:li></rdf:Bag></rdf:RDF>"
    )
    got = set(triples(doc, "9"))
    assert ("http://hem.org/room#a", RDF + "type", P + "Room", "iri", None, None) in got
    assert ("http://x/bag", RDF + "_2", "two", "literal", XSD_STRING, None) in got
    assert any(t[1] == RDF + "first" and t[2] == "http://x/1" for t in got)
    assert any(t[0] == "http://hem.org/room#a" and t[1] == P + "maintenance" and t[3] == "bnode" for t in got)


@pytest.mark.parametrize(
    "doc",
    [
        PLAIN[:200],  # truncated
        PLAIN.replace("</p:hasValue>", "</p:value>"),  # mismatched tag
        PLAIN.replace("83.0", "83 & 84"),  # unescaped ampersand
        "<root><child/></root>",  # XML but not RDF/XML
        '<!DOCTYPE rdf:RDF [<!ENTITY a "b">]>' + PLAIN,  # DTDs are refused
    ],
)
def test_broken_documents_are_refused(doc):
    with pytest.raises(NotRdfXml):
        triples(doc, "1")
