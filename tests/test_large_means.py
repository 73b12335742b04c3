from pricemill.operators import incremental
from pricemill.operators.releases import panel_to_figures, releases_to_figures
from pricemill.session import materialize
from tests.compare import assert_rows, capture_stages
from tests.large import (
    LARGE_SCALE_CONF,
    PANEL_ROWS,
    make_large_panel,
    make_sparse_releases,
)


def test_changed_means_are_recomputed_without_full_shuffle(spark, configure):
    configure(LARGE_SCALE_CONF)
    figures_df = materialize(panel_to_figures(make_large_panel(spark)))
    changed_df = materialize(
        releases_to_figures(make_sparse_releases(spark)).repartition(8)
    )
    existing_mart = materialize(incremental.category_mart(figures_df))
    with capture_stages(spark) as stages:
        updates_df = incremental.category_mart_updates(
            figures_df, changed_df, existing_mart
        )
        assert_rows(
            updates_df.select("n_values", "avg_index").distinct(), [(100, 100.0)]
        )
    assert 0 < sum(stage.rows_shuffled for stage in stages) < PANEL_ROWS / 3
