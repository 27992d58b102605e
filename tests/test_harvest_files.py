import gzip
import os
import tempfile
import xml.etree.ElementTree as ET
from collections import Counter

import pyarrow.parquet as pq

from conftest import data_dir
from vellum.operators import profile
from vellum.sinks.xml import write_records_xml
from vellum.sources.harvest import parse_records, read_records_table
from vellum.streaming import harvest_stream

# Made-up harvest files for the test: a truncated record followed by a whole
# one, an undeclared entity, a deletion, and marker files that hold no record.
GOOD = "<record><header><identifier>{i}</identifier></header><metadata><article><body><p>{i} &lt; 2</p><fig/></body></article></metadata></record>"
TRUNCATED = "<record><header><identifier>7</identifier></header><metadata><article><body><p>cut"
ENTITY = "<record><header><identifier>8</identifier></header><metadata><article><body><p>a&nbsp;b</p></body></article></metadata></record>"
DELETED = '<record><header status="deleted"><identifier>9</identifier></header></record>'

FILES = {
    "2016/2016-01-01_2016-01-02/records00000.xml.gz": [GOOD.format(i=1), TRUNCATED, GOOD.format(i=2)],
    "2016/2016-01-01_2016-01-02/records00001.xml.gz": [ENTITY, DELETED],
    "2016/2016-01-03_2016-01-04/records00000.xml.gz": [GOOD.format(i=3), GOOD.format(i=3)],
}


def _tree(files, root=None):
    root = root or tempfile.mkdtemp(prefix="run-tree-")
    for path, recs in files.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with gzip.open(target, "wt", encoding="utf-8") as fh:
            fh.write("<records>\n" + "".join(r + "\n" for r in recs) + "</records>\n")
    for marker in ("2016/2016-01-01_2016-01-02/__COMPLETED__", "2016/.gitkeep", "2016/2016-01-03_2016-01-04/.DS_Store"):
        target = os.path.join(root, marker)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        open(target, "w").close()
    return root


def test_tag_vocabulary_and_schema_profile_match_brute_force(spark):
    path = data_dir("sf0.001") + "/harvest_records.parquet"
    parsed = parse_records(read_records_table(spark, path))
    tags = {r.tag: r.records for r in profile.tag_vocabulary(parsed).collect()}
    paths = {r.path: (r.records, r.max_repeat) for r in profile.schema_profile(parsed).collect()}
    want_tags, want_paths, repeat = Counter(), Counter(), Counter()
    for xml in pq.read_table(path).column("xml").to_pylist():
        try:
            root = ET.fromstring(xml)
        except ET.ParseError:
            continue
        names = {el.tag.rsplit("}", 1)[-1] for el in root.iter()}
        want_tags.update(names)
        seen = Counter()

        def walk(el, p):
            for c in el:
                q = p + "/" + c.tag.rsplit("}", 1)[-1]
                seen[q] += 1
                for a in c.attrib:
                    seen[q + "/@" + a.rsplit("}", 1)[-1]] += 1
                walk(c, q)

        walk(root, "record")
        want_paths.update(seen.keys())
        for k, v in seen.items():
            repeat[k] = max(repeat[k], v)
    assert tags == dict(want_tags)
    assert paths == {k: (v, repeat[k]) for k, v in want_paths.items()}


def test_written_xml_files_hold_the_same_records(spark):
    records = [GOOD.format(i=k) + ("\n" if k % 3 else "") for k in range(25)] + [DELETED, GOOD.format(i=1)]
    out = os.path.join(tempfile.mkdtemp(prefix="run-xml-"), "out")
    write_records_xml(spark.createDataFrame([(x,) for x in records], "xml string"), out, records_per_file=10)
    files = [os.path.join(out, name) for name in os.listdir(out) if name.endswith(".gz")]
    assert len(files) == 3
    roots = [ET.fromstring(gzip.open(path, "rt", encoding="utf-8").read()) for path in files]
    assert {root.tag for root in roots} == {"records"}
    assert Counter(ET.tostring(r).strip() for root in roots for r in root) == Counter(ET.tostring(ET.fromstring(x)) for x in records)


def test_daily_counts_keep_their_state_in_few_partitions(spark):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    out, ck = (tempfile.mkdtemp(prefix="run-stream-") for _ in range(2))
    harvest_stream.start_daily_counts(spark, _tree(FILES), out, ck).awaitTermination()
    partitions = [name for name in os.listdir(f"{ck}/state/0") if name.isdigit()]
    assert len(partitions) == harvest_stream.STATE_PARTITIONS < int(usual)
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
