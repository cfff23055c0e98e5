"""XML readers on small made-up documents, feeding the same cleaning as the tables."""

from __future__ import annotations

import os
import tempfile
from contextlib import contextmanager

from meridian.plans.citations.jobs import clean_citations
from meridian.plans.postings.jobs import clean_postings
from meridian.sources import xml

# Made-up bibliographic records: two authors (one without a fore name), two languages,
# a repeated descriptor and a nested PMID inside a comment-like element that must not start a record.
CITATIONS = """<?xml version="1.0"?>
<Set>
<MedlineCitation><PMID Version="1">101</PMID>
  <Article><AuthorList><Author><LastName>Roe</LastName><ForeName>Ann</ForeName></Author>
  <Author><LastName>Poe</LastName></Author></AuthorList><Language>eng</Language><Language>fre</Language></Article>
  <MeshHeadingList><MeshHeading><DescriptorName UI="D1">Cells</DescriptorName></MeshHeading>
  <MeshHeading><DescriptorName UI="D1">Cells</DescriptorName></MeshHeading></MeshHeadingList>
  <CommentsCorrectionsList><CommentsCorrections><PMID Version="1">999</PMID></CommentsCorrections></CommentsCorrectionsList>
  <KeywordList><Keyword MajorTopicYN="N">alpha</Keyword></KeywordList>
</MedlineCitation>
<MedlineCitation><PMID Version="1">102</PMID><Article><Language>ger</Language></Article></MedlineCitation>
</Set>"""

# Made-up map extract with a node, a way and an ignored relation.
MAP = """<?xml version="1.0"?>
<osm version="0.6">
 <bounds minlat="1" minlon="1" maxlat="2" maxlon="2"/>
 <node id="1" version="2" changeset="5" timestamp="2012-03-28T18:31:23Z" user="amy" uid="7" lat="41.5" lon="-87.5">
  <tag k="addr:street" v="Oak St"/><tag k="amenity" v="cafe"/></node>
 <node id="2" visible="true" version="1" changeset="5" timestamp="2012-03-28T18:31:23Z" user="amy" uid="7" lat="41.6" lon="-87.6"/>
 <way id="10" version="1" changeset="6" timestamp="2013-01-01T00:00:00Z" user="bo" uid="8">
  <nd ref="1"/><nd ref="2"/><nd ref="1"/><tag k="highway" v="residential"/></way>
 <relation id="20" version="1" changeset="6" timestamp="2013-01-01T00:00:00Z" user="bo" uid="8">
  <member type="node" ref="1" role=""/></relation>
</osm>"""

# Made-up search results.
POSTINGS = """<?xml version="1.0"?>
<response><results>
<result><jobtitle>Data/Analyst</jobtitle><company>Acme | Co</company><city>Austin</city><state>TX</state>
<date>Thu, 24 Dec 2015 04:25:04 GMT</date><snippet>
Analyze data
</snippet><url>http://jobs.example/1</url><latitude>30.1</latitude><longitude>-97.7</longitude>
<jobkey>k1</jobkey><formattedRelativeTime>1 day ago</formattedRelativeTime></result>
<result><jobtitle>Clerk</jobtitle><company></company><date>bad date</date><url>http://jobs.example/2</url>
<jobkey>k2</jobkey></result>
</results></response>"""


def write(text: str, name: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="meridian-xml-"), name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_citations(spark):
    raw = xml.read_citations(spark, write(CITATIONS, "c.xml"))
    rows = {r["pmid"]: r for r in clean_citations(raw).collect()}
    assert set(rows) == {"101"}
    r = rows["101"]
    assert r["authors"] == ["Roe Ann", "Poe"] and r["langs"] == ["eng", "fre"]
    assert r["descriptors"] == ["Cells", "Cells"] and r["keywords"] == ["alpha"]


def test_postings(spark):
    rows = {r["jobkey"]: r for r in clean_postings(xml.read_postings(spark, write(POSTINGS, "p.xml"))).collect()}
    assert rows["k1"]["jobtitle"] == "Data Analyst" and rows["k1"]["company"] == "Acme  Co"
    assert rows["k1"]["snippet"] == "Analyze data" and rows["k1"]["posted_at"].year == 2015
    assert rows["k2"]["company"] is None and rows["k2"]["posted_at"] is None


@contextmanager
def block_size(spark, size: str):
    """Let Spark cut files into blocks of this size."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    for n in names:
        spark.conf.set(n, size)
    yield
    for n, value in zip(names, before, strict=True):
        spark.conf.set(n, value)


def test_one_file_is_read_by_many_tasks(spark):
    # Made-up elements with and without end tags, quoted brackets, a comment and one longer than a block.
    many = "".join(f"""<node id="{i}" version="1" user='a "b" > {i}'/>
      <way id="{i}" version="2" user=" é&#10;&lt;way id=" ><nd ref="{i}"/><tag k="a/b" v="x>y"/></way >
      <!-- <node id="-1"/> --><relation id="{i}" version="3"><tag k="" v="{'long ' * (i % 97 * 20)}"/></relation>""" for i in range(300))
    path = write(f'<?xml version="1.0"?><osm><bounds minlat="1"/>{many}</osm>', "m.osm")
    other = write(MAP, "n.osm")
    with block_size(spark, "4000b"):
        elements = xml.read_map_elements(spark, [path, other])
        tasks, rows = elements.rdd.getNumPartitions(), elements.collect()
    assert tasks > 50 and len(rows) == 904
    found = {(r["kind"], r["id"]): r for r in rows if r["changeset"] is None}
    assert len(found) == 900
    assert found["node", 7]["user"] == 'a "b" > 7' and found["node", 7]["tags"] is None
    assert found["way", 299]["user"] == " é\n<way id=" and found["way", 299]["node_refs"] == [299]
    assert found["way", 5]["tags"][0].asDict() == {"k": "a/b", "v": "x>y"}
    assert found["relation", 96]["tags"][0].asDict() == {"k": "", "v": "long " * 1920}


def test_records_of_one_file_are_read_by_many_tasks(spark):
    records = CITATIONS.split("<Set>")[1].split("</Set>")[0]
    path = write("<Set>" + records * 100 + "</Set>", "c.xml")
    with block_size(spark, "4000b"):
        citations = xml.read_citations(spark, path)
        tasks, rows = citations.rdd.getNumPartitions(), citations.collect()
    assert tasks > 10 and len(rows) == 200 and len({str(r) for r in rows}) == 2
