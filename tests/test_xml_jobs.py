"""Test the XML views against a reference implementation that uses Python's ElementTree."""

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

import pytest

from starmill.operators.xml import XmlField, XmlRows, shred_xml
from starmill.plans import people, products
from tests.support.compare import assert_rows_equal, database, collect_sorted_rows


def read_xml_documents(data_dir, query):
    """Yield each row's leading columns and its last column parsed as ``[root]``, or ``[]`` if null or malformed."""
    for *columns, document in database(data_dir).sql(query).fetchall():
        try:
            yield columns, [ElementTree.fromstring(document or "")]
        except ElementTree.ParseError:
            yield columns, []


def find_nodes(nodes, path):
    for name in path.split():
        nodes = [
            child
            for node in nodes
            for child in node
            if child.tag.rpartition("}")[2] == name
        ]
    return nodes


def convert_value(value, spec):
    """Parse ``value`` with ``spec`` if callable, else truncate it to that length. Return None if empty or invalid."""
    try:
        return None if not value else spec(value) if callable(spec) else value[:spec]
    except (ValueError, ArithmeticError, LookupError):
        return None


def text(nodes, path, spec=None):
    fragments = (
        fragment
        for node in find_nodes(nodes, path)
        for fragment in [node.text, *(child.tail for child in node)]
    )
    return convert_value(
        next(
            (
                fragment.strip()
                for fragment in fragments
                if fragment and fragment.strip()
            ),
            None,
        ),
        spec,
    )


def extract_values(nodes, specs):
    return [text(nodes, path, spec) for path, spec in specs.items()]


def day(value):
    return datetime.date.fromisoformat(re.findall(r"^(\d{4}-\d\d-\d\d)Z?$", value)[0])


def number(value):
    return Decimal(value).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def flag(value):
    return {"1": True, "true": True, "0": False, "false": False}[value]


def place(nodes, parent_path, max_length=None):
    return [
        text(nodes, f"{parent_path} Location Loc.{part}", max_length)
        for part in ("CountryRegion", "State", "City")
    ]


def test_additional_contact_info(spark, large_data):
    query = "SELECT businessentityid, firstname, middlename, lastname, additionalcontactinfo FROM persons"
    paths = {
        "telephoneNumber": ["number", "SpecialInstructions"],
        "homePostalAddress": [
            "Street",
            "City",
            "StateProvince",
            "PostalCode",
            "CountryRegion",
            "SpecialInstructions",
        ],
        "eMail": [
            "eMailAddress",
            "SpecialInstructions",
            "SpecialInstructions telephoneNumber number",
        ],
    }
    expected = [
        (
            *person,
            *(
                text(find_nodes(root, contact_type)[:1], path)
                for contact_type in paths
                for path in paths[contact_type]
            ),
        )
        for person, root in read_xml_documents(large_data, query)
    ]
    assert_rows_equal(people.additional_contact_info(spark, large_data), expected)


def test_person_demographics(spark, large_data):
    specs = {
        "TotalPurchaseYTD": number,
        "DateFirstPurchase": day,
        "BirthDate": day,
        "MaritalStatus": 1,
    }
    specs |= {
        "YearlyIncome": 30,
        "Gender": 1,
        "TotalChildren": int,
        "NumberChildrenAtHome": int,
    }
    specs |= {
        "Education": 30,
        "Occupation": 30,
        "HomeOwnerFlag": flag,
        "NumberCarsOwned": int,
    }
    query = "SELECT businessentityid, demographics FROM persons WHERE demographics IS NOT NULL"
    expected = [
        (*person, *extract_values(root, specs))
        for person, root in read_xml_documents(large_data, query)
    ]
    assert_rows_equal(people.person_demographics(spark, large_data), expected)


def test_store_demographics(spark, large_data):
    specs = {
        "AnnualSales": number,
        "AnnualRevenue": number,
        "BankName": 50,
        "BusinessType": 5,
        "YearOpened": int,
    }
    specs |= {
        "Specialty": 50,
        "SquareFeet": int,
        "Brands": 30,
        "Internet": 30,
        "NumberEmployees": int,
    }
    query = "SELECT partnerid, partnername, demographics FROM partners"
    query += " WHERE partnertype = 'store' AND demographics IS NOT NULL"
    expected = [
        (*store, *extract_values(root, specs))
        for store, root in read_xml_documents(large_data, query)
    ]
    assert_rows_equal(people.store_demographics(spark, large_data), expected)


def test_resumes(spark, large_data):
    employment_specs = {
        "Emp.StartDate": day,
        "Emp.EndDate": day,
        "Emp.OrgName": 100,
        "Emp.JobTitle": 100,
    }
    employment_specs |= dict.fromkeys(
        ["Emp.Responsibility", "Emp.FunctionCategory", "Emp.IndustryCategory"]
    )
    education_specs = {
        "Edu.Level": 50,
        "Edu.StartDate": day,
        "Edu.EndDate": day,
        "Edu.Degree": 50,
        "Edu.Major": 50,
    }
    education_specs |= {
        "Edu.Minor": 50,
        "Edu.GPA": 5,
        "Edu.GPAScale": 5,
        "Edu.School": 100,
    }
    summary_rows = []
    employment_rows = []
    education_rows = []
    for employee, root in read_xml_documents(
        large_data, "SELECT businessentityid, resume FROM employees"
    ):
        name = [
            text(root, f"Name Name.{part}", 30)
            for part in ("Prefix", "First", "Middle", "Last", "Suffix")
        ]
        address = [
            text(root, "Address Addr.Type", 30),
            *place(root, "Address Addr.Location", 100),
        ]
        contact_info = extract_values(
            root, {"Address Addr.PostalCode": 20, "EMail": None, "WebSite": None}
        )
        summary_rows.append(
            (*employee, *name, text(root, "Skills"), *address, *contact_info)
        )
        for position, entry in enumerate(find_nodes(root, "Employment"), start=1):
            employment_rows.append(
                (
                    *employee,
                    position,
                    *extract_values([entry], employment_specs),
                    *place([entry], "Emp.Location"),
                )
            )
        for position, entry in enumerate(find_nodes(root, "Education"), start=1):
            education_rows.append(
                (
                    *employee,
                    position,
                    *extract_values([entry], education_specs),
                    *place([entry], "Edu.Location", 100),
                )
            )
    assert_rows_equal(people.resume_summary(spark, large_data), summary_rows)
    assert_rows_equal(people.resume_employment(spark, large_data), employment_rows)
    assert_rows_equal(people.resume_education(spark, large_data), education_rows)


def test_catalog_description(spark, large_data):
    specs = {"Summary p": None, "Manufacturer Name": None, "Manufacturer Copyright": 30}
    child_tags = {
        "Manufacturer": ["ProductURL"],
        "Features Warranty": ["WarrantyPeriod", "Description"],
        "Features Maintenance": ["NoOfYears", "Description"],
        "Features": ["wheel", "saddle", "pedal", "BikeFrame", "crankset"],
        "Picture": ["Angle", "Size", "ProductPhotoID"],
        "Specifications": [
            "Material",
            "Color",
            "ProductLine",
            "Style",
            "RiderExperience",
        ],
    }
    specs |= {
        f"{parent} {child}": 256
        for parent in child_tags
        for child in child_tags[parent]
    }
    specs |= {"Features BikeFrame": None, "Specifications RiderExperience": 1024}
    query = "SELECT productid, modelname, catalogdescription FROM products WHERE catalogdescription IS NOT NULL"
    expected = [
        (*product, *extract_values(root, specs))
        for product, root in read_xml_documents(large_data, query)
    ]
    assert_rows_equal(products.catalog_description(spark, large_data), expected)


def test_manufacturing_steps(spark, large_data):
    attribute_specs = {
        "LocationID": int,
        "SetupHours": number,
        "MachineHours": number,
        "LaborHours": number,
        "LotSize": int,
    }
    expected = []
    for product, root in read_xml_documents(
        large_data, "SELECT productid, instructions FROM products"
    ):
        for location_no, location in enumerate(find_nodes(root, "Location"), start=1):
            attribute_values = [
                convert_value(location.get(name), spec)
                for name, spec in attribute_specs.items()
            ]
            for step_no, step in enumerate(find_nodes([location], "step"), start=1):
                expected.append(
                    (
                        *product,
                        location_no,
                        step_no,
                        text(root, ""),
                        *attribute_values,
                        text([step], "", 1024),
                    )
                )
    assert_rows_equal(products.manufacturing_steps(spark, large_data), expected)


# Synthetic documents; the last few are intentionally malformed.
@pytest.mark.parametrize(
    ("document", "expected"),
    [
        (
            '<?xml version="1.0"?><p:r xmlns:p="urn:a"><p:a k="7"> x &amp; y </p:a></p:r>\n',
            ("x & y", "x & y", 7),
        ),
        (
            '<!-- <note> --><r><a/><a k="n/a"> <b>inner</b> after <b/> more</a></r><!-- end -->',
            ("after", None, None),
        ),
        ("<r><a><![CDATA[1 < 2]]></a></r>", ("1 < 2", "1 < 2", None)),
        (
            "<r><other><a>elsewhere</a></other><a>𠀋𠀋𠀋𠀋𠀋𠀋</a></r>",
            ("𠀋" * 6, "𠀋" * 5, None),
        ),
        (
            '<r xmlns:p="urn:a"><A k="1">x</A><p:A/><a K="2" p:K="3" k="7">y</a></r>',
            ("y", "y", 7),
        ),
        ('<r><a k="7" K="2"><![CDATA[<A K="1">]]></a></r>', ('<A K="1">', "<A K=", 7)),
        ('<r><a j=\' K="1"\'>set K="2"></a></r>', ('set K="2">', "set K", None)),
        (
            '<!DOCTYPE r [<!ELEMENT r ANY><!-- ]> --><!ENTITY e "]>">]><r><a>x</a></r>',
            ("x", "x", None),
        ),
        (
            '\ufeff<?xml version="1.0"?><!DOCTYPE r SYSTEM "r.dtd"><r><r/><a>x</a></r >',
            ("x", "x", None),
        ),
        ("<r/>", (None, None, None)),
        (None, (None, None, None)),
        ("<r><a>whole</a><a>cut", (None, None, None)),
        ("<r><a>whole</a><b></r>", (None, None, None)),
        ("<r><a>whole</a></r>trailing", (None, None, None)),
        ("<r><a>one</a></r><r><a>two</a></r>", (None, None, None)),
        ("<r><a>whole</a></r> junk </r>", (None, None, None)),
        ("<r><a>whole</a></r><!DOCTYPE r>", (None, None, None)),
        ("<r><a>mixed</A></r>", (None, None, None)),
        ("", (None, None, None)),
    ],
)
@pytest.mark.parametrize("case_sensitive", ["true", "false"])
def test_field_extracts_first_direct_text_node_at_path(
    spark, configure, case_sensitive, document, expected
):
    configure({"spark.sql.caseSensitive": case_sensitive})
    fields = [
        XmlField("any", "a"),
        XmlField("first", "a[1]", max_length=5),
        XmlField("key", "a/@k", "int"),
    ]
    assert collect_sorted_rows(
        shred_xml(spark.sql("SELECT string(?) AS doc", [document]), "doc", fields)
    ) == [expected]


def test_row_element_matching_is_case_sensitive(spark):
    df = spark.sql("SELECT '<r><E><a>0</a></E><e><a>1</a></e></r>' AS doc")
    assert collect_sorted_rows(
        shred_xml(df, "doc", [], XmlRows("e", "entry_no", [XmlField("a", "a", "int")]))
    ) == [(1, 1)]


def test_self_closing_root_keeps_its_attributes(spark):
    df = spark.sql("""SELECT '<!DOCTYPE r><r K="1" k="a/>b"/><!-- end -->' AS doc""")
    assert collect_sorted_rows(shred_xml(df, "doc", [XmlField("key", "@k")])) == [
        ("a/>b",)
    ]


def test_missing_field_is_null_in_its_own_row(spark):
    df = spark.createDataFrame(
        [(1, "<r><e><a>1</a></e><e/><e><b>x</b><a>3</a></e></r>")], "id int, doc string"
    )
    row_spec = XmlRows("e", "entry_no", [XmlField("a", "a", "int"), XmlField("b", "b")])
    assert collect_sorted_rows(shred_xml(df, "doc", [], row_spec)) == [
        (1, 1, 1, None),
        (1, 2, None, None),
        (1, 3, 3, "x"),
    ]
