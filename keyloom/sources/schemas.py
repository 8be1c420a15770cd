"""Explicit schemas for all source tables. Schema inference is never used."""

_STAFF_IMAGE_TYPE = (
    "struct<instructor_name: string, dept_name: string, salary: decimal(10,2)>"
)

SCHEMAS = {
    # Trade: suppliers represent dealers, parts their products, and line items their stock and sales.
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
    "price_list": "entry_id bigint, dealer_id bigint, ciudad string, producto string, precio int",
    # Staff: departments, instructors and their change feed, projects and participation requests.
    "department": """
        dept_name string, dept_building string, manager_id bigint,
        min_salary decimal(10,2), max_salary decimal(10,2)""",
    "instructor": """
        instructor_id bigint, instructor_name string, dept_name string, salary decimal(10,2),
        manager_id bigint, job_id string, email string, hire_date date, city string""",
    "instructor_changes": f"""
        change_id bigint, changed_at timestamp_ntz, op string, instructor_id bigint,
        old_row {_STAFF_IMAGE_TYPE}, new_row {_STAFF_IMAGE_TYPE}""",
    "project": "project_id bigint, pr_status string, pr_duration int",
    "participates": """
        request_id bigint, requested_at timestamp_ntz, op string, project_id bigint, instructor_id bigint,
        extra_payment decimal(10,2)""",
    # University: students, courses, teaching assignments and enrolments.
    "student": """
        student_id bigint, student_name string, dept_name string, instructor_id bigint, dni string,
        phone string, address string, city string, country_id string, enrolled_on string,
        credits_earned string""",
    "course": """
        course_id string, title string, dept_name string, course_type string, credits int,
        prereq_ids array<string>""",
    "teaches": "instructor_id bigint, course_id string, sec_id string, semester string, sec_year int",
    "takes": """
        student_id bigint, course_id string, sec_id string, semester string, sec_year int,
        grade decimal(3,1), recorded_at timestamp_ntz""",
    # Power grid: stations with their deliveries, grids with their lines, owners and zones, and transfers.
    "estacion": """
        enombre string, transformadores int,
        entregas array<struct<
            pnombre: string, cantidad: int, fecha: date, numreactores: int, residuos: int>>""",
    "red_distribucion": """
        numred bigint, enombre string, longitudmaxima decimal(10,2),
        lineas array<struct<nlinea: int, longitud: decimal(10,2)>>,
        pertenece array<struct<cnombre: string, capitalsocial: int, numacciones: int>>,
        distribuye array<struct<
            nsubestacion: string, zcodigo: string, provincia: string, consumomedio: decimal(9,2),
            consinstituciones: decimal(9,2), consparticulares: decimal(9,2), consempresas: decimal(9,2)>>""",
    "envia_energia": "numred_envia bigint, numred_recibe bigint, volumen int",
}

SECTION_KEY = ("course_id", "sec_id", "semester", "sec_year")
ENROLMENT_KEY = ("student_id", *SECTION_KEY)
