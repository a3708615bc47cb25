"""Run a job from the command line: python -m tallyforge JOB DATA_DIR OUTPUT_DIR."""

import argparse
import logging
from collections.abc import Sequence

from tallyforge.plans.attrition.job import attrition_model
from tallyforge.plans.attrition.scoring import attrition_new_staff_scoring
from tallyforge.plans.attrition.warehouse import staff_warehouse_report
from tallyforge.plans.cars.job import car_price_model, car_price_quotes
from tallyforge.plans.digits.job import digit_recognition
from tallyforge.plans.digits.width import digits_kernel_width
from tallyforge.plans.films.job import film_board
from tallyforge.plans.forecast.demand import product_forecast_selection
from tallyforge.plans.forecast.job import segment_forecast
from tallyforge.plans.intake import load_folder
from tallyforge.plans.investments.countries import eligible_countries_from_list
from tallyforge.plans.investments.job import investment_sector_report
from tallyforge.plans.loans.employers import loan_employer_risk
from tallyforge.plans.loans.job import loan_default_drivers
from tallyforge.plans.loans.risk import loan_default_model
from tallyforge.plans.store.job import store_star_report
from tallyforge.plans.store.profit import store_profit_effects
from tallyforge.plans.store.warehouse import store_star_schema_load
from tallyforge.plans.taxi.job import taxi_supply_gap
from tallyforge.session import build_session
from tallyforge.streaming.digits import digit_labelling_stream
from tallyforge.streaming.funding import country_funding_stream
from tallyforge.streaming.loan_book import merge_delivery
from tallyforge.streaming.orders import segment_monthly_stream
from tallyforge.streaming.taxi import taxi_gap_stream

JOBS = {
    "intake": load_folder,
    "sales": store_star_report,
    "sales-warehouse": store_star_schema_load,
    "profit-effects": store_profit_effects,
    "films": film_board,
    "investments": investment_sector_report,
    "countries": eligible_countries_from_list,
    "taxi": taxi_supply_gap,
    "loans": loan_default_drivers,
    "loan-risk": loan_default_model,
    "employer-risk": loan_employer_risk,
    "attrition": attrition_model,
    "staff-scores": attrition_new_staff_scoring,
    "staff-warehouse": staff_warehouse_report,
    "car-prices": car_price_model,
    "car-quotes": car_price_quotes,
    "digits": digit_recognition,
    "digits-untuned": digits_kernel_width,
    "forecast": segment_forecast,
    "demand": product_forecast_selection,
    "taxi-stream": taxi_gap_stream,
    "order-stream": segment_monthly_stream,
    "funding-stream": country_funding_stream,
    "digit-stream": digit_labelling_stream,
    "loan-book": merge_delivery,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and print the first rows of its main table."""
    summaries = (
        f"  {name:16}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="tallyforge",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir", help="the folder of input tables, or catalog:DATABASE"
    )
    parser.add_argument(
        "output_dir", help="where to publish; a stream keeps its progress there"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyforge").setLevel(logging.INFO)
    result = JOBS[args.job](build_session(args.master), args.data_dir, args.output_dir)
    result.show(args.rows)


if __name__ == "__main__":
    main()
