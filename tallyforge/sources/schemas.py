"""Explicit schemas for the input tables. Dates, times and percentages are read as strings."""

from collections.abc import Iterable

from tallyforge.functions.sql import quoted

SCHEMAS = {
    "store_orders": """
        row_id bigint, order_id string, order_date string, ship_date string, ship_mode string,
        cust_id bigint, segment string, city string, state_name string, country string,
        postal_code string, market string, prod_id string, category string, sub_category string,
        product_name string, sales_amount double, quantity int, discount double, profit double,
        shipping_cost double, order_priority string""",
    "store_customers": """
        cust_id bigint, customer_name string, province string, customer_region string,
        customer_segment string""",
    "films": """
        line_no bigint, movie string, lead_actor string, rdate string, ocollection double,
        wcollection double, fwcollection double, tcollection double, verdict string""",
    "companies": """
        permalink string, company_name string, homepage_url string, category_list string,
        company_status string, country_code string, state_code string, region_name string,
        city string, founded_at string""",
    "funding_rounds": """
        funding_round_permalink string, company_permalink string, funding_round_type string,
        funding_round_code string, funded_at string, raised_amount_usd double""",
    "sector_mapping": """
        category_list string, automotive_sports int, blanks int, cleantech_semiconductors int,
        entertainment int, health int, manufacturing int, news_search_messaging int,
        other_sectors int, social_finance_analytics_advertising int""",
    "taxi_requests": """
        request_id bigint, pickup_point string, driver_id bigint, request_status string,
        request_timestamp string, drop_timestamp string""",
    "loans": """
        line_no bigint, loan_id bigint, member_id bigint, loan_amnt int, term string,
        int_rate string, installment double, grade string, sub_grade string, emp_title string,
        emp_length string, home_ownership string, annual_inc double, verification_status string,
        issue_d string, loan_status string, pymnt_plan string, description string, purpose string,
        addr_state string, dti double, earliest_cr_line string, pub_rec int, revol_util string,
        policy_code int, dti_joint double, verification_status_joint string, tax_liens int""",
    "employees": """
        employee_id bigint, age int, attrition string, business_travel string, department string,
        distance_from_home int, education int, education_field string, employee_count int,
        gender string, job_level int, job_role string, marital_status string, monthly_income int,
        num_companies_worked int, over18 string, percent_salary_hike int, standard_hours int,
        stock_option_level int, total_working_years int, training_times_last_year int,
        years_at_company int, years_since_last_promotion int, years_with_curr_manager int,
        environment_satisfaction int, job_satisfaction int, work_life_balance int,
        job_involvement int, performance_rating int""",
    "personnel": """
        employee_id bigint, age int, attrition string, business_travel string, department string,
        distance_from_home int, education int, education_field string, employee_count int,
        gender string, job_level int, job_role string, marital_status string, monthly_income int,
        num_companies_worked int, over18 string, percent_salary_hike int, standard_hours int,
        stock_option_level int, total_working_years int, training_times_last_year int,
        years_at_company int, years_since_last_promotion int, years_with_curr_manager int""",
    "employee_survey": """
        employee_id bigint, environment_satisfaction int, job_satisfaction int,
        work_life_balance int""",
    "manager_survey": "employee_id bigint, job_involvement int, performance_rating int",
    "country_lists": "country_name string, country_code string, page_no bigint, page_text string",
    "cars": """
        car_id bigint, symboling int, car_name string, fueltype string, aspiration string,
        doornumber string, carbody string, drivewheel string, enginelocation string,
        wheelbase double, carlength double, carwidth double, carheight double, curbweight int,
        enginetype string, cylindernumber string, enginesize int, fuelsystem string,
        boreratio double, stroke double, compressionratio double, horsepower int, peakrpm int,
        citympg int, highwaympg int, price double""",
    "digit_images": "image_id bigint, source_file string, label int, pixels array<int>",
    # The subset of the wholesale star schema used by the revenue report.
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_extendedprice double, l_discount double",
    "part": "p_partkey bigint, p_type string",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}

# Tables with free-text columns, whose exports may contain line breaks inside quoted fields.
FREE_TEXT_TABLES = {
    "store_orders",
    "store_customers",
    "films",
    "companies",
    "loans",
    "country_lists",
}

ATTENDANCE_KEY = ("employee_id", "sheet")


def attendance_schema(day_columns: Iterable[str]) -> str:
    """Return the DDL schema of unioned badge sheets: key columns plus one string column per day."""
    day_fields = (f"{quoted(day)} string" for day in day_columns)
    return ", ".join(["employee_id bigint", "sheet string", *day_fields])
