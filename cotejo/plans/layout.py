"""Schemas of the uploaded files and shared audit constants."""

from cotejo.operators.extract import Field, Kind

# Adjustment file schema, in file order: column name, exact header text and type.
ADJUSTMENT_FIELDS = (
    Field("tit_tipo_id", "Tipo de documento de identificación del titular"),
    Field("tit_id", "Número de documento de identificación del titular"),
    Field("ben_tipo_id", "Tipo de documento de identificación del Beneficiario"),
    Field("ben_id", "Número de documento de identificación del Beneficiario"),
    Field("nov_grupo_etario", "Grupo etario del Beneficiario"),
    Field("nov_tipo", "Tipo de Novedad"),
    Field("nov_dias_cobrados", "Días cobrados", Kind.NUMBER),
    Field("nov_valor_prima_dia", "Valor de la prima diaria", Kind.NUMBER),
    Field("nov_valor_prorrateo", "Valor de la Novedad", Kind.NUMBER),
    Field("nov_descuento", "Descuento de Fidelidad", Kind.NUMBER),
    Field("nov_valor_con_dcto", "Valor de la novedad con descuento", Kind.NUMBER),
    Field("nov_iva", "Valor IVA", Kind.NUMBER),
    Field("nov_valor_neto", "Valor Neto de la Novedad", Kind.NUMBER),
    Field("nov_fec_ini_periodo", "Fecha inicio periodo de la novedad", Kind.DATE),
    Field("nov_fec_fin_periodo", "Fecha fin periodo de la novedad", Kind.DATE),
    Field("nov_fec_ini_facturacion", "Fecha inicio de periodo", Kind.DATE),
    Field("nov_fec_fin_facturacion", "Fecha fin de periodo", Kind.DATE),
    Field("cod_usuario", "Código de usuario"),
    Field("ser_dpto", "Código DANE Departamento"),
    Field("ser_ciudad", "Código DANE Ciudad"),
)

# File name that identifies an upload as a member roster, and the roster schema.
ROSTER_FILE_NAME = "initial_base.csv"
ROSTER_FIELDS = (
    Field("cod_usuario", "CODIGO"),
    Field("ben_tipo_id_base", "COD_TIP_ID_BEN"),
    Field("ben_id_base", "ID_BEN"),
)

# Billable adjustment types. A credit reverses a charge.
ADJUSTMENT_TYPES = ("AJE_POS", "AJE_NEG", "RET", "AJE_INC")
CHARGE = "AJE_POS"
CREDIT = "AJE_NEG"
INCLUSION = "AJE_INC"

# Regex patterns for the location codes: department, and city within the department.
PLACE_FORMATS = {"ser_dpto": "[0-9]{2}", "ser_ciudad": "[0-9]{3}"}

# Status codes for lines and loads, and the two validation verdicts.
ACTIVE, WITHDRAWN = 1, 0
OK, NO_OK = "OK", "NO OK"

USER = "cod_usuario"
VERDICT = "estado_validacion_manual"
LINE_ID = ("load_id", "linea")
STAGED_COLUMNS = (*LINE_ID, "valor", "estado")
PERIOD = ("nov_fec_ini_periodo", "nov_fec_fin_periodo")
BILLING_PERIOD = ("nov_fec_ini_facturacion", "nov_fec_fin_facturacion")

# Each business key may be billed once per load. It excludes the beneficiary, so two dependants count as duplicates.
BUSINESS_KEY = ("tit_tipo_id", "tit_id", "anio", "mes", "nov_tipo")

FIELD_COLUMNS = tuple(field.column for field in ADJUSTMENT_FIELDS)
LINE_COLUMNS = (*LINE_ID, *FIELD_COLUMNS, "anio", "mes")
HEADERS = {field.column: field.key for field in ADJUSTMENT_FIELDS}


def columns_of(kind: Kind) -> list[str]:
    """Return the adjustment column names of the given kind, in file order."""
    return [field.column for field in ADJUSTMENT_FIELDS if field.kind == kind]
