"""Map wrangling: raw map elements to nested documents, street audits and frequency queries.

Nodes and ways are shaped into documents with edit metadata, address and tag
maps (unusable keys dropped, last repeat winning), written as JSON lines with a
Parquet working copy, and queried for collection size, top values, cuisines and
contributor activity.  Street names are audited for unexpected final words and
abbreviations are expanded.
"""
