"""A made-up six-person roster with hand-computed results, built in memory.

All names, dates and parties are invented for the tests. as_of is
2023-12-17; one term is open; the region domain has four labels.
"""

from __future__ import annotations

import datetime as dt

from rolespan.sources.tables import DOMAIN_SCHEMA, RECORDS_SCHEMA, REGISTER_SCHEMA, SPANS_SCHEMA, SourceTables

AS_OF = dt.date(2023, 12, 17)
AT = dt.datetime(2025, 3, 1, 12, 0)

REGISTER = [
    ("Aldér, Runo", "Blue", "Nord (NO)", "16.11.1850", "10.03.1853", "M", "16.11.1850", AT),
    ("von Berg, Ilka M.", "Blue", "Süd (SU)", "16.11.1850", "31.12.1852", "W", "1.1.1851", AT),
    ("Corvin-Dahl, Teo", "Green", "Nord (NO)", "05.04.1853", "31.12.1855", "M", "05.04.1853", AT),
    ("Eskil, Mara", "Red", "West (WE)", "07.12.1853", "30.06.1854", "W", "01.01.1854", AT),
    ("Falk, Oren", "Blue", "Nord (NO)", "09.12.2020", "31.12.2022", "M", "01.01.2021", AT),
    ("Gisel, Yara", "Green", "Süd (SU)", "07.12.2022", None, "W", "01.01.2023", AT),
]

SPANS = [
    (1, "1850–1853", "Runo Aldér", "1796–1853"),
    (2, "1851–1852", "Ilka M. von Berg", "1804–1880"),
    (3, "1853–1855", "Teo Corvin-Dahl", "1810–1871"),
    (4, "1854–1854", "Mara Eskil", "1815–1890"),
    (5, "2021–2022", "Oren Falk", "1960–"),
    (6, "2023–", "Yara Gisel", "1971–"),
]

RECORDS = [
    (6, "Yára Gisel", "30.06.1971", "G", "SU", "Au, Bach", "07.12.2022", None, None),
    (5, "Oren Falk", "01.01.1960", "B", "NO", "Au", "09.12.2020", "31.12.2022", None),
    (4, "Mara Eskil", "12.06.1815", "R", "WE", "Dorf", "07.12.1853", "30.06.1854", "02.02.1890"),
    (3, "Teo Corvin Dahl", "20.09.1810", "G", "NO", "Bach", "05.04.1853", "30.12.1855", "15.08.1871"),
    (2, "Ilka von Berg", "29.02.1804", "B", "SU", "Egg", "16.11.1850", "31.12.1852", "01.05.1880"),
    (1, "Runo Alder", "03.03.1796", "B", "NO", "Au", "16.11.1850", None, "10.03.1853"),
]

DOMAIN = [("NO", "Nord (NO)"), ("SU", "Süd (SU)"), ("WE", "West (WE)"), ("OS", "Ost (OS)")]


def tables(spark, register=None, spans=None, records=None, domain=None) -> SourceTables:
    return SourceTables(
        register=spark.createDataFrame(REGISTER if register is None else register, REGISTER_SCHEMA),
        spans=spark.createDataFrame(SPANS if spans is None else spans, SPANS_SCHEMA),
        records=spark.createDataFrame(RECORDS if records is None else records, RECORDS_SCHEMA),
        domain=spark.createDataFrame(DOMAIN if domain is None else domain, DOMAIN_SCHEMA),
    )
