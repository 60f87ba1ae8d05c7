"""Aggregate metrics for each pair of services over their shared cases, without a row per pair and case.

Each task pivots a batch of cases into a matrix with one column per service and sums each column. The output
size per batch depends only on the number of services.
"""

from collections.abc import Callable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from aftercast.functions.columns import sum_columns
from aftercast.schemas import LONG, double_fields, struct_of

PairMetricFn = Callable[[SimpleNamespace, SimpleNamespace, SimpleNamespace], np.ndarray]


def compute_pairwise_totals(cases: DataFrame, **metrics: PairMetricFn) -> DataFrame:
    """Count the shared ``cases`` and sum each metric over them per ``service`` and ``partner``, including self-pairs.

    Each case has numeric columns and a ``members`` array holding a ``service_id`` and numeric fields per service.
    Each metric is an elementwise function of the service's values, the partner's values and the case's values.
    """
    schema = struct_of(
        service=LONG, partner=LONG, cases=LONG, **double_fields(*metrics)
    )
    arrow_schema = to_arrow_schema(schema)
    case_fields = [name for name in cases.columns if name != "members"]
    member_fields = [
        name
        for name in cases.schema["members"].dataType.elementType.names
        if name != "service_id"
    ]

    def sum_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        members = batch["members"].flatten()
        case_indices = batch["members"].value_parent_indices().to_numpy()
        services, service_indices = np.unique(
            members.field("service_id").to_numpy(), return_inverse=True
        )

        def to_matrix(values: np.ndarray) -> np.ndarray:
            matrix = np.zeros((len(batch), len(services)), values.dtype)
            matrix[case_indices, service_indices] = values
            return matrix

        is_member = to_matrix(np.ones(len(members), bool))
        matrices = {
            name: to_matrix(members.field(name).to_numpy().astype(float))
            for name in member_fields
        }
        for column, service in enumerate(services):
            case_mask = is_member[:, column]
            partner_values = SimpleNamespace(
                **{name: matrix[case_mask] for name, matrix in matrices.items()}
            )
            service_values = SimpleNamespace(
                **{
                    name: matrix[:, [column]]
                    for name, matrix in vars(partner_values).items()
                }
            )
            case_values = SimpleNamespace(
                **{
                    name: batch[name].to_numpy()[case_mask, None]
                    for name in case_fields
                }
            )
            is_shared = is_member[case_mask]
            totals = [
                (metric(service_values, partner_values, case_values) * is_shared).sum(
                    axis=0, dtype=float
                )
                for metric in metrics.values()
            ]
            output_arrays = [
                np.full_like(services, service),
                services,
                is_shared.sum(axis=0),
                *totals,
            ]
            yield pa.record_batch(output_arrays, schema=arrow_schema).filter(
                is_shared.any(axis=0)
            )

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from sum_batch(batch)

    return (
        cases.mapInArrow(sum_batches, schema)
        .groupBy("service", "partner")
        .agg(*sum_columns("cases", *metrics))
    )
