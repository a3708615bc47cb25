from tallyforge.plans.films import plain_sql
from tallyforge.plans.films.job import film_board
from tallyforge.plans.films.takings import film_lead_verdicts
from tests.support import read_report_tables


def test_board_matches_plain_sql_and_breaks_ties_by_input_order(spark, rough, tmp_path):
    rough.check(film_board(spark, rough.dir, str(tmp_path)), plain_sql.FILM_BOARD)

    board = read_report_tables(spark, film_board, tmp_path)["board"].set_index(
        ["section", "item"]
    )
    assert (
        board.movie["top", "1"]
        == board.movie["record", "ocollection"]
        == "First of a tie"
    )
    assert board.movie["top", "2"] is None


def test_board_reports_zeros_for_empty_input(spark, empty, tmp_path):
    assert (
        empty.check(film_board(spark, empty.dir, str(tmp_path)), plain_sql.FILM_BOARD)
        == 13
    )


def test_lead_verdicts_match_plain_sql(spark, rough):
    assert (
        rough.check(film_lead_verdicts(spark, rough.dir), plain_sql.FILM_LEAD_VERDICTS)
        > 0
    )
