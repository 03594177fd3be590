"""Column names and schemas shared across jobs."""

from collections.abc import Mapping

Schema = Mapping[str, str]

ID = "sk_id_curr"
LABEL = "target"
SCORE = "pd_1"

# Categorical application features, in table column order.
CATEGORIES = (
    "name_contract_type",
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    "name_type_suite",
    "name_income_type",
    "name_education_type",
    "name_family_status",
    "name_housing_type",
    "occupation_type",
    "weekday_appr_process_start",
    "organization_type",
)

# Numeric application features, in table column order.
NUMERICS = (
    "cnt_children",
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "region_population_relative",
    "days_birth",
    "days_employed",
    "days_registration",
    "days_id_publish",
    "flag_mobil",
    "flag_emp_phone",
    "flag_work_phone",
    "flag_cont_mobile",
    "flag_phone",
    "flag_email",
    "cnt_fam_members",
    "region_rating_client",
    "region_rating_client_w_city",
    "hour_appr_process_start",
    "reg_region_not_live_region",
    "reg_region_not_work_region",
    "live_region_not_work_region",
    "reg_city_not_live_city",
    "reg_city_not_work_city",
    "live_city_not_work_city",
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
    "obs_30_cnt_social_circle",
    "def_30_cnt_social_circle",
    "obs_60_cnt_social_circle",
    "def_60_cnt_social_circle",
    "days_last_phone_change",
    "amt_req_credit_bureau_hour",
    "amt_req_credit_bureau_day",
    "amt_req_credit_bureau_week",
    "amt_req_credit_bureau_mon",
    "amt_req_credit_bureau_qrt",
    "amt_req_credit_bureau_year",
)

# Features in an application message payload. The JSON field names are uppercase.
MESSAGE_FEATURES: Schema = {
    "name_contract_type": "string",
    "code_gender": "string",
    "flag_own_car": "string",
    "flag_own_realty": "string",
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
    "amt_goods_price": "double",
    "days_birth": "double",
    "days_employed": "double",
    "name_education_type": "string",
    "name_family_status": "string",
    "name_housing_type": "string",
    "organization_type": "string",
    "ext_source_1": "double",
    "ext_source_2": "double",
    "ext_source_3": "double",
}

# Message fields read by the scorer, and fields accepted in a client's intake request.
EVENT_FIELDS: Schema = {ID: "bigint", **MESSAGE_FEATURES}
REQUEST_FIELDS: Schema = {**EVENT_FIELDS, LABEL: "bigint"}

# Columns that uniquely identify a message within a topic.
POSITION = ("msg_partition", "msg_offset")

# Sort keys for scores: message arrival order and score log sequence.
ARRIVAL_ORDER: Schema = {
    "arrived_at": "timestamp_ntz",
    "msg_partition": "bigint",
    "msg_offset": "bigint",
}
LOG_ORDER: Schema = {"log_seq": "bigint"}

MESSAGE: Schema = {**ARRIVAL_ORDER, "msg_key": "binary", "msg_value": "binary"}

# Timestamps are stored in UTC without a time zone.
SCORE_FIELDS: Schema = {ID: "bigint", SCORE: "double", "ts": "timestamp_ntz"}
