"""Customer, employee and partner jobs: directories, XML extraction and the organisation hierarchy."""

from starmill.plans.people.directories import (
    current_departments,
    employee_department_history,
    employee_directory,
    individual_customers,
    partner_addresses,
    partner_contacts,
    salesperson_directory,
    state_country_view,
)
from starmill.plans.people.documents import (
    additional_contact_info,
    person_demographics,
    resume_education,
    resume_employment,
    resume_summary,
    store_demographics,
)
from starmill.plans.people.maintenance import (
    customer_territory_update,
    sorted_table_copy,
)
from starmill.plans.people.organisation import org_path_convert, org_rollup

__all__ = [
    "additional_contact_info",
    "current_departments",
    "customer_territory_update",
    "employee_department_history",
    "employee_directory",
    "individual_customers",
    "org_path_convert",
    "org_rollup",
    "partner_addresses",
    "partner_contacts",
    "person_demographics",
    "resume_education",
    "resume_employment",
    "resume_summary",
    "salesperson_directory",
    "sorted_table_copy",
    "state_country_view",
    "store_demographics",
]
