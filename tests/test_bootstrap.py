"""Test bootstrap error bands against the fitted model and known effects."""

import numpy as np
import pandas as pd
import pytest

from tests.support import run_reference_sql, cell_match_mask, collect_sorted_rows
from wardlens.model.bootstrap import bootstrap_error_bands
from wardlens.queries import modelling


def test_every_price_model_cell_has_error_band(spark, tiny_data):
    bands_df = modelling.term_error_bands(spark, tiny_data)
    cells_df = modelling.additive_model_fit(spark, tiny_data)
    band_rows = sorted(bands_df.collect())
    assert [cell[:13] for cell in band_rows] == collect_sorted_rows(cells_df)
    design_pdf = (
        run_reference_sql("design_matrix", tiny_data)
        .to_pandas()
        .query("2014 <= transaction_year <= 2025")
    )
    design_pdf = design_pdf.dropna(subset="transaction_price")
    assert [cell.sale_count for cell in band_rows] == [
        cell_match_mask(cell, design_pdf).sum() for cell in band_rows
    ]

    bands_pdf = pd.DataFrame(band_rows, columns=bands_df.columns)
    assert (
        np.isfinite(bands_pdf["score_sd"]).all()
        and 0.5 < bands_pdf["score_sd"][0] / design_pdf["transaction_price"].sem() < 2
    )
    significant_counts = (
        bands_pdf[bands_pdf["clear_of_zero"]].groupby("term")["sale_count"].sum()
    )
    constant_columns = [
        name for name in design_pdf if design_pdf[name].nunique(dropna=False) == 1
    ]
    assert (
        significant_counts["area_sqm"] > len(design_pdf) / 2
        and constant_columns
        and not significant_counts.index.isin(constant_columns).any()
    )
