"""Builders for minimal XLSX workbooks used in tests."""

import io
import zipfile

WORKBOOK_PARTS = {
    "workbook.xml": """<workbook xmlns="m" xmlns:r="r"><sheets>
        <sheet name="North" r:id="a"/><sheet name="South" r:id="b"/></sheets></workbook>""",
    "_rels/workbook.xml.rels": """<Relationships><Relationship Id="a" Target="worksheets/1.xml"/>
        <Relationship Id="b" Target="/xl/worksheets/2.xml"/>
        <Relationship Id="c" Type="r/styles" Target="styles.xml"/>
        <Relationship Id="d" Type="r/sharedStrings" Target="sharedStrings.xml"/></Relationships>""",
    "sharedStrings.xml": """<sst xmlns="m"><si><t>Day</t></si>
        <si><r><t>a, </t></r><r><t>"b"</t></r></si></sst>""",
    "styles.xml": """<styleSheet xmlns="m"><numFmts>
        <numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm"/>
        <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs>
        <xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>
        <xf numFmtId="21"/></cellXfs></styleSheet>""",
    "worksheets/1.xml": """<worksheet xmlns="m"><sheetData>
        <row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>
        <row r="2"><c s="1"><v>45356</v></c><c s="3"><v>2.5</v></c><c t="b"><v>1</v></c></row>
        <row r="4"><c s="2"><v>45356.5</v></c></row></sheetData></worksheet>""",
    "worksheets/2.xml": """<worksheet xmlns="m"><sheetData>
        <row><c t="inlineStr"><is><t>é</t></is></c><c><f>1+1</f><v>2</v></c></row>
        </sheetData></worksheet>""",
}


def build_workbook(parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def build_single_sheet_workbook(rows, settings_xml=""):
    """Build a single-sheet workbook from one string of cell XML per row."""
    workbook_xml = f"""<workbook xmlns="m" xmlns:r="r">{settings_xml}
        <sheets><sheet name="Only" r:id="a"/></sheets></workbook>"""
    rows_xml = "".join(f"<row>{row}</row>" for row in rows)
    sheet_xml = f'<worksheet xmlns="m"><sheetData>{rows_xml}</sheetData></worksheet>'
    return build_workbook(
        WORKBOOK_PARTS | {"workbook.xml": workbook_xml, "worksheets/1.xml": sheet_xml}
    )


def build_text_cells(*texts):
    return "".join(f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in texts)
