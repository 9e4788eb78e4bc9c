"""A seven-release package worked out by hand; every expected value in the tests follows from it.

Names, ids and amounts are made up for the tests.
"""

import json

from compraflow.sources.packages import scan_packages

GOLDEN_RELEASES = [
    {"buyer": {"name": "Health"},
     "tender": {"id": "10-1-LPU24", "title": "Contratación Directa de papel",
                "period": {"startDate": "2024-03-10T09:00:00-03:00"},
                "items": [{"id": "i1", "classification": {"id": "C1"}, "description": "Paper", "quantity": 10},
                          {"id": "i2", "description": "Toner", "quantity": "2.5"}]},
     "awards": [{"id": "a1", "status": "active", "value": {"amount": 2500000, "currency": "ARS"},
                 "suppliers": [{"name": "Acme"}, {"name": "Beta"}]},
                {"id": "a2", "status": "active", "value": {"amount": 1000000, "currency": "ARS"},
                 "suppliers": [{"name": "Acme"}]}],
     "contracts": [{"id": "PO-2", "awardID": "a2"}, {"id": "PO-1", "awardID": "a1"}]},
    {"buyer": {"name": "Works"},
     "tender": {"period": {"startDate": ""},
                "items": [{"classification": {"id": "C1"}, "description": "Paper", "quantity": "n/a"}]},
     "awards": [{"id": "a1", "status": "pending", "date": "2023-12-31T22:30:00-03:00",
                 "value": {"amount": 3500000, "currency": "USD"}, "suppliers": [{"name": "Gamma"}]}],
     "contracts": [{"id": "PO-3", "awardID": "a1", "description": "Orden del Proceso Nº 20-7-CDI23"}]},
    {"tender": {"title": "LICITACION PUBLICA de obra",
                "items": [{"classification": {"id": "C1"}, "description": "Paper", "quantity": 4},
                          {"id": "i9", "quantity": 1}]},
     "awards": [{"id": "a1", "status": "active", "value": {"amount": 500000, "currency": "ARS"}, "suppliers": []}],
     "contracts": [{"id": "PO-4", "awardID": "a1", "dateSigned": "2024-03-20T10:00:00-03:00",
                    "description": "sin proceso"}]},
    {"date": "2024-05-01T08:00:00-03:00", "buyer": {"name": "Works"},
     "tender": {"id": "30-1-CDI24", "items": [{"classification": {"id": "C2"}, "description": "Paper", "quantity": 7}]}},
    {"date": "2024-07-01T08:00:00-03:00", "buyer": {"name": "Works"}, "tender": {"id": "40-1-AM24"},
     "awards": [{"status": "cancelled", "value": {"amount": "abc"}, "suppliers": [{"name": "Delta"}]}],
     "contracts": [{"id": "PO-5"}]},
    {"date": "2024-08-01T08:00:00-03:00", "buyer": {"name": "Health"},
     "tender": {"id": "x", "title": "licitación publica", "period": {"startDate": "not a date"},
                "items": [{"id": "C3", "description": "Ink", "quantity": 1}]},
     "awards": [{"id": "a1", "status": "active", "value": {"amount": 1000000, "currency": "ARS"},
                 "suppliers": [{"name": "Acme"}]}]},
    {"buyer": {"name": "Health"},
     "tender": {"id": "y", "title": "Contratacion", "submissionMethodDetails": "Directa",
                "items": [{"id": "C3", "description": "Ink"}]},
     "awards": [{"id": "a1", "status": "active", "value": {"amount": -250000, "currency": "ARS"},
                 "suppliers": [{"name": "Beta"}]}]},
]

GOLDEN_URI = "file:///packages/golden.json"


def package_frame(spark, releases=None, uri=GOLDEN_URI, body=None):
    """A packages DataFrame (uri, body) holding one package document."""
    if body is None:
        body = json.dumps({"releases": GOLDEN_RELEASES if releases is None else releases}, ensure_ascii=False, indent=1)
    return spark.createDataFrame([(uri, body)], "uri STRING, body STRING")


def golden_releases(spark):
    return scan_packages(package_frame(spark))
