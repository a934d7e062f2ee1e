"""RDF/XML to triples for one document: the per-row helper behind the shredding job.

Spark runs it batch by batch through ``mapInArrow`` (see ``sensorgraph.operators.ingest``); all
grouping, typing and validation of the triples happens afterwards in Spark expressions.

Covered: ``rdf:RDF`` root, ``rdf:Description`` and typed node elements, ``rdf:about``,
``rdf:ID``, ``rdf:nodeID`` and anonymous nodes, property attributes, ``rdf:resource``,
nested node elements, ``rdf:datatype``, ``xml:lang``, ``xml:base``, ``rdf:li`` and the parse
types ``Resource``, ``Literal`` and ``Collection``. Documents with a DTD are refused.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from urllib.parse import urljoin

from sensorgraph.vocab import HAS_SENSOR, HAS_VALUE, RDF, RDF_XMLLITERAL, SAMPLING_TIME, VALUE_TYPE, XSD_STRING

XML_NS = "http://www.w3.org/XML/1998/namespace"
_LANG = "{%s}lang" % XML_NS
_BASE = "{%s}base" % XML_NS
_R = "{%s}" % RDF
_ABOUT, _ID, _NODEID, _RESOURCE = _R + "about", _R + "ID", _R + "nodeID", _R + "resource"
_DATATYPE, _PARSETYPE = _R + "datatype", _R + "parseType"
# Attributes that are syntax, not properties, on node and property elements.
_SYNTAX_ATTRS = {_ABOUT, _ID, _NODEID, _RESOURCE, _DATATYPE, _PARSETYPE, _R + "bagID", _R + "aboutEach"}


class NotRdfXml(ValueError):
    """The document is not well-formed XML or breaks the RDF/XML grammar."""


_DESCRIPTION = RDF + "Description"
_XML_ATTR = "{%s}" % XML_NS
_IRIS: dict[str, str] = {}


def _iri(tag: str) -> str:
    """Full IRI of a ``{namespace}local`` name; names repeat, so conversions are kept."""
    iri = _IRIS.get(tag)
    if iri is None:
        if not tag.startswith("{"):
            raise NotRdfXml("element or attribute without namespace: %s" % tag)
        ns, local = tag[1:].split("}", 1)
        if len(_IRIS) > 10_000:
            _IRIS.clear()
        iri = _IRIS[tag] = ns + local
    return iri


class _Shredder:
    def __init__(self, scope: str):
        self.scope = scope
        self.out: list[tuple] = []
        self.fresh = 0

    def bnode(self, label: str | None = None) -> str:
        if label is None:
            self.fresh += 1
            label = ".b%d" % self.fresh  # cannot clash with an XML name given in rdf:nodeID
        return "_:%s:%s" % (self.scope, label)

    def emit(self, s, p, o, kind, dt=None, lang=None):
        self.out.append((s, p, o, kind, dt, lang))

    def literal(self, s, p, text, dt, lang):
        if dt is None and lang is None:
            dt = XSD_STRING
        self.emit(s, p, text, "literal", dt, lang)

    def node(self, el, base, lang) -> tuple[str, str]:
        """Triples of a node element; returns its term and kind."""
        a = el.attrib
        if _BASE in a:
            base = urljoin(base, a[_BASE])
        lang = a.get(_LANG, lang) or None
        if _ABOUT in a:
            subj, kind = urljoin(base, a[_ABOUT]) if base else a[_ABOUT], "iri"
        elif _ID in a:
            subj, kind = (base or "") + "#" + a[_ID], "iri"
        elif _NODEID in a:
            subj, kind = self.bnode(a[_NODEID]), "bnode"
        else:
            subj, kind = self.bnode(), "bnode"
        tag = _iri(el.tag)
        if tag != _DESCRIPTION:
            self.emit(subj, RDF + "type", tag, "iri")
        self.property_attrs(subj, el, base, lang)
        if el.text and el.text.strip():
            raise NotRdfXml("text inside a node element")
        li = 0
        for child in el:
            if child.tail and child.tail.strip():
                raise NotRdfXml("text between property elements")
            pred = _iri(child.tag)
            if pred == RDF + "li":
                li += 1
                pred = RDF + "_%d" % li
            self.property(subj, pred, child, base, lang)
        return subj, kind

    def property_attrs(self, subj, el, base, lang):
        for key, val in el.attrib.items():
            if key in _SYNTAX_ATTRS or key.startswith(_XML_ATTR) or not key.startswith("{"):
                continue
            pred = _iri(key)
            if pred == RDF + "type":
                self.emit(subj, pred, urljoin(base, val) if base else val, "iri")
            else:
                self.literal(subj, pred, val, None, lang)

    def property(self, subj, pred, el, base, lang):
        a = el.attrib
        if _BASE in a:
            base = urljoin(base, a[_BASE])
        lang = a.get(_LANG, lang) or None
        parse_type = a.get(_PARSETYPE)
        children = list(el)
        if parse_type == "Resource":
            obj = self.bnode()
            self.emit(subj, pred, obj, "bnode")
            for child in children:
                self.property(obj, _iri(child.tag), child, base, lang)
        elif parse_type == "Literal":
            text = (el.text or "") + "".join(ET.tostring(c, encoding="unicode") for c in children)
            self.emit(subj, pred, text, "literal", RDF_XMLLITERAL, None)
        elif parse_type == "Collection":
            items = [self.node(c, base, lang) for c in children]
            head = RDF + "nil"
            head_kind = "iri"
            for term, kind in reversed(items):
                cell = self.bnode()
                self.emit(cell, RDF + "first", term, kind)
                self.emit(cell, RDF + "rest", head, head_kind)
                head, head_kind = cell, "bnode"
            self.emit(subj, pred, head, head_kind)
        elif parse_type is not None:
            raise NotRdfXml("unknown parseType %s" % parse_type)
        elif children:
            if len(children) != 1 or (el.text and el.text.strip()) or (children[0].tail and children[0].tail.strip()):
                raise NotRdfXml("a property holds one node element and no text")
            obj, kind = self.node(children[0], base, lang)
            self.emit(subj, pred, obj, kind)
        elif _RESOURCE in a or _NODEID in a or any(
            k not in _SYNTAX_ATTRS and k.startswith("{") and not k.startswith(_XML_ATTR) for k in a
        ):
            if _RESOURCE in a:
                obj, kind = (urljoin(base, a[_RESOURCE]) if base else a[_RESOURCE]), "iri"
            elif _NODEID in a:
                obj, kind = self.bnode(a[_NODEID]), "bnode"
            else:
                obj, kind = self.bnode(), "bnode"
            self.emit(subj, pred, obj, kind)
            self.property_attrs(obj, el, base, lang)
        else:
            self.literal(subj, pred, el.text or "", a.get(_DATATYPE), None if _DATATYPE in a else lang)


def triples(doc: str, scope: str) -> list[tuple]:
    """Distinct triples ``(s, p, o, o_kind, o_dt, o_lang)`` of one RDF/XML document.

    Blank nodes are written ``_:<scope>:<label>`` so that labels of different documents never
    meet. Plain literals carry the datatype ``xsd:string``; tagged ones carry only the tag.
    Raises ``NotRdfXml`` when the document cannot be read.
    """
    text = doc.strip()
    if "<!DOCTYPE" in text or "<!ENTITY" in text:
        raise NotRdfXml("DTDs are refused")
    try:
        root = ET.fromstring(text)
    except ET.ParseError as err:
        raise NotRdfXml(str(err)) from None
    shred = _Shredder(scope)
    if root.tag != _R + "RDF":
        raise NotRdfXml("root element is not rdf:RDF")
    if root.text and root.text.strip():
        raise NotRdfXml("text inside rdf:RDF")
    base = root.get(_BASE) or ""
    lang = root.get(_LANG)
    for el in root:
        if el.tail and el.tail.strip():
            raise NotRdfXml("text inside rdf:RDF")
        shred.node(el, base, lang)
    return list(dict.fromkeys(shred.out))


def sensors(found: list[tuple]) -> list[tuple]:
    """What a document's triples say of each subject that has a kind or a value: ``(sensor, value_type, room, values, times)``.

    A repeated kind or room counts by its smallest name; values and times are all given, as they are written.
    """
    rooms: dict[str, str] = {}
    about: dict[str, tuple[list, list, list]] = {}
    part = {VALUE_TYPE: 0, HAS_VALUE: 1, SAMPLING_TIME: 2}
    for s, p, o, kind, _, _ in found:
        if p in part:
            about.setdefault(s, ([], [], []))[part[p]].append(o)
        elif p == HAS_SENSOR and kind != "literal":
            rooms[o] = min(s, rooms.get(o, s))
    return [(s, min(kinds, default=None), rooms.get(s), values, times) for s, (kinds, values, times) in about.items() if kinds or values]
