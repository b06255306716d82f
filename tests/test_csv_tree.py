"""Raw CSV files, from folder trees and tables, read record by record and turned into the structured dataset.

The worked tree is made up for the test and its rows were derived by hand.
"""

import csv
import io

import pyarrow.parquet as pq
import pytest
from row_helpers import row_bag

from beatline import jobs
from beatline.operators.feeds import feed_manifest

STREET = "Crime ID,Extra,Longitude,Latitude,Crime type,Last outcome category\n"
OUTCOMES = "Crime ID,Extra,Longitude,Latitude,Outcome type\n"
TREE = {
    "2020-01/2020-01-metropolitan-street.csv": STREET + """m1,x,-0.1,51.5,Burglary,Under investigation
m2,x,-0.2,51.6,Burglary,No suspect
m3,x,,,Drugs,Under investigation
m4,x,-0.3,51.7,Burglary,Under investigation
m5,x,-0.4,51.8,Robbery,Under investigation
m6,x,-0.000123,51.4,"Theft, ""other""\",
,x,-0.1,51.5,Anti-social behaviour,
""",
    "2020-01/2020-01-metropolitan-outcomes.csv": OUTCOMES + """m1,x,-0.10,51.50,Charged
m3,x,,,Cautioned
m4,x,-0.3,51.7,Charged
m4,x,-0.3,51.7,Fined
m4,y,-0.3,51.7,Fined
m5,x,-0.41,51.8,Charged
m7,x,-0.5,51.9,Fined
""",
    "2020-01/2020-01-city-of-london-street.csv": STREET + """c1,x,-0.09,51.51,Drugs,NA
,x,-0.08,51.52,Anti-social behaviour,
,y,-0.08,51.52,Anti-social behaviour,
""",
    "2020-01/2020-01-north-wales-outcomes.csv": OUTCOMES + "w1,x,-3.8,53.1,Charged\n",
    "a +b%20/2020-02/2020-02-metropolitan-street.csv": STREET + "m2,x,-0.2,51.6,Burglary,No suspect\nm8,x,-0.6,51.3,Drugs,Under investigation\n",
    "a +b%20/2020-02/2020-02-metropolitan-outcomes.csv": OUTCOMES + "m1,x,-0.1,51.5,Fined\nm8,x,-0.6,51.3,\n",
    "a +b%20/2020-02/2020-02-city-of-london-street.csv": STREET + ",x,-0.07,51.53,Anti-social behaviour,\n",
    "a +b%20/2020-02/2020-02-city-of-london-outcomes.csv": OUTCOMES,
    "notes.txt": "Crime ID\n1\n",
}
EXPECTED = [
    ("m1", "metropolitan", 51.5, -0.1, "Burglary", "Charged"),
    ("m1", "metropolitan", 51.5, -0.1, None, "Fined"),
    ("m2", "metropolitan", 51.6, -0.2, "Burglary", "No suspect"),
    ("m3", "metropolitan", None, None, "Drugs", "Cautioned"),
    ("m4", "metropolitan", 51.7, -0.3, "Burglary", "Charged"),
    ("m4", "metropolitan", 51.7, -0.3, "Burglary", "Fined"),
    ("m5", "metropolitan", 51.8, -0.4, "Robbery", "Under investigation"),
    ("m5", "metropolitan", 51.8, -0.41, None, "Charged"),
    ("m6", "metropolitan", 51.4, -0.000123, 'Theft, "other"', None),
    ("m7", "metropolitan", 51.9, -0.5, None, "Fined"),
    ("m8", "metropolitan", 51.3, -0.6, "Drugs", "Under investigation"),
    ("c1", "city of london", 51.51, -0.09, "Drugs", None),
    (None, "city of london", 51.52, -0.08, "Anti-social behaviour", None),
    (None, "city of london", 51.53, -0.07, "Anti-social behaviour", None),
    ("w1", "north wales", 53.1, -3.8, None, "Charged"),
]


def _save(root, tree) -> str:
    for path, content in tree.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content.encode())
    return str(root)


def test_a_missing_header_is_named_with_its_file(spark, tmp_path):
    root = _save(tmp_path / "tree", TREE | {"2020-03/2020-03-x-outcomes.csv": "Crime ID,Longitude,Latitude\n1,2,3\n"})
    with pytest.raises(ValueError, match="2020-03/2020-03-x-outcomes.csv lacks the column 'Outcome type'"):
        jobs.extract_csv_tree(spark, "", root)


def test_an_extract_takes_a_header_without_a_line_end(spark, tmp_path):
    root = _save(tmp_path / "tree", TREE | {"2020-03/2020-03-metropolitan-street.csv": STREET.strip()})
    assert row_bag(jobs.extract_csv_tree(spark, "", root).collect()) == row_bag(EXPECTED)
