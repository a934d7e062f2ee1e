"""Vocabulary of the home-sensor graphs: namespaces, predicates and kinds of measurement."""

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
XSD = "http://www.w3.org/2001/XMLSchema#"

# Namespaces of homes, rooms, sensors, places and predicates.
HEM = "http://hem.org"
HOME_NS = HEM + "/home#"
ROOM_NS = HEM + "/room#"
SENSOR_NS = HEM + "/sensor#"
PLACE_NS = HEM + "/place#"
P = HEM + "/predicate#"

RDF_TYPE = RDF + "type"
RDF_LANGSTRING = RDF + "langString"
RDF_XMLLITERAL = RDF + "XMLLiteral"
RDFS_LABEL = RDFS + "label"

XSD_STRING = XSD + "string"
XSD_INTEGER = XSD + "integer"
XSD_DECIMAL = XSD + "decimal"
XSD_FLOAT = XSD + "float"
XSD_DOUBLE = XSD + "double"
XSD_DATETIME = XSD + "dateTime"
XSD_BOOLEAN = XSD + "boolean"
NUMERIC_TYPES = (XSD_INTEGER, XSD_DECIMAL, XSD_FLOAT, XSD_DOUBLE)


def p(name: str) -> str:
    """Full IRI of a predicate or class in the home vocabulary."""
    return P + name


HAS_VALUE = p("hasValue")
VALUE_TYPE = p("valueType")
SAMPLING_TIME = p("samplingTime")
HAS_SENSOR = p("hasSensor")
SENSOR_ID = p("sensorID")
INSTALLED_AT = p("installedAt")
CALIBRATION_OFFSET = p("calibrationOffset")
MAINTENANCE = p("maintenance")
PERFORMED_AT = p("performedAt")
REPLACED_BY = p("replacedBy")
PART_OF = p("partOf")
LOCATED_IN = p("locatedIn")
ADJACENT_TO = p("adjacentTo")
AREA = p("area")
ROOM_CLASS = p("Room")
SENSOR_CLASS = p("Sensor")

# The six pollutants scored by the air-quality index, in the order of the breakpoint tables.
POLLUTANTS = ("PM10", "PM2p5", "O3", "CO", "SO2", "NO2")
# Text fragments that mark a message as carrying a pollutant, matched before parsing;
# carbon monoxide is matched with its tags so that CO2 does not pass.
POLLUTANT_MARKS = ("PM10", "PM2p5", "O3", ">CO<", "SO2", "NO2")
CLIMATE_TYPES = ("temp", "humidity")
FORMALDEHYDE = "HCHO"
# Every kind of measurement a sensor reports.
MEASUREMENT_TYPES = POLLUTANTS + CLIMATE_TYPES + ("HCHO", "CO2")

# Closing tag that ends one RDF/XML message in a text stream.
CLOSING_TAG = "</rdf:RDF>"
