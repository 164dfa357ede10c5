"""Small hand-made catalogs for edge-case tests.  Every value is made up for
the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from seqlab.sources.catalog import Catalog
from seqlab.sources.schemas import CATALOG_SCHEMAS

T0 = datetime(2024, 1, 1)


def catalog(spark, **rows) -> Catalog:
    """A catalog whose tables hold the given rows (dicts); missing tables are
    empty."""
    tables = {}
    for name, schema in CATALOG_SCHEMAS.items():
        data = rows.get(name, [])
        tuples = [tuple(r.get(f.name) for f in schema.fields) for r in data]
        tables[name] = spark.createDataFrame(tuples, schema)
    return Catalog(spark, None, tables=tables)


def one_library(spark, read="PE150", totalbases=2000, rl=(150, 150), q30=(800, 800),
                q20=(900, 900), n_count=0, extra_runs=()):
    """One group, one pure library with one sample, one run on one flow cell
    and one final seq; ``extra_runs`` adds (run_idx, run_group_idx, read)
    runs sharing the seq layout."""
    runs = [dict(idx=10, lane=1, is_use=1, planned_output=Decimal("1.0000"), r1_report_path="r1",
                 r2_report_path="r2", run_groups=[dict(idx=100, read=read, flow_cell_id="FC1",
                                                      status="완료")])]
    seqs = [dict(idx=1000, readlength="150", readlength_1=rl[0], readlength_2=rl[1],
                 totalbases=totalbases, totalreads=10, n_count=n_count,
                 q30_more_bases_R1=q30[0], q30_more_bases_R2=q30[1],
                 q20_more_bases_R1=q20[0], q20_more_bases_R2=q20[1], created_at=T0)]
    rawdata = [dict(fk_run_idx=10, fk_seq_idx=1000, rawdata_group=dict(idx=1, is_final=1),
                    rawdata_path=dict(idx=7, path="/v/p", server_ip="h"), created_at=T0)]
    run_ids = [10]
    for i, (run_idx, rg_idx, rg_read) in enumerate(extra_runs):
        runs.append(dict(idx=run_idx, lane=2, is_use=1, planned_output=Decimal("1.0000"),
                         run_groups=[dict(idx=rg_idx, read=rg_read, flow_cell_id="FC2",
                                          status="완료")]))
        seq_idx = 2000 + i
        seqs.append(dict(seqs[0], idx=seq_idx))
        rawdata.append(dict(rawdata[0], fk_run_idx=run_idx, fk_seq_idx=seq_idx))
        run_ids.append(run_idx)
    return catalog(
        spark,
        analysis_group=[dict(idx=1, fk_service_idx=1, fk_auto_delivery_group_idx=5,
                             analysis_idxs=[1], created_at=T0)],
        service=[dict(idx=1, fk_project_idx=1, descriptors=[])],
        analysis=[dict(idx=1, fk_library_idx=1, is_pure=0, run_idxs=run_ids)],
        library=[dict(idx=1, fk_sample_idx=1, name="L1", is_pure=1,
                      library_groups=[dict(idx=1, started_by="a")], sample_qc_idxs=[])],
        sample=[dict(idx=1, delivery_name="S1", sample_qc_idxs=[])],
        run=runs, seq=seqs, rawdata=rawdata,
        auto_delivery_group_detail=[dict(fk_auto_delivery_group_idx=5, fk_library_idx=1)],
    )
