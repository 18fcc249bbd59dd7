"""Constants for the labels and categorical values used in spending statements."""

# Values of the ``stage`` column, in budget execution order.
COMMITTED = "Despesas Empenhadas"
VERIFIED = "Despesas Liquidadas"
PAID = "Despesas Pagas"
CARRIED_UNVERIFIED = "Inscrição de Restos a Pagar Não Processados"
CARRIED_VERIFIED = "Inscrição de Restos a Pagar Processados"
CARRIED = (CARRIED_UNVERIFIED, CARRIED_VERIFIED)
STAGES = (COMMITTED, VERIFIED, PAID, *CARRIED)

# Values of the ``account_kind`` column: the level of an account within a statement.
TOTAL = "agregado"
FUNCTION = "funcao"
SUBFUNCTION = "subfuncao"
REMAINDER = "agregado_subfuncao"
OTHER = "outro"

# Account labels of a statement's two grand totals, and the prefix and label of a function's remainder line.
TOTAL_LABELS = ("Despesas Exceto Intraorçamentárias", "Despesas Intraorçamentárias")
REMAINDER_PREFIX = "FU"
REMAINDER_LABEL = "Demais Subfunções"

# Prefixes meaning "city hall of" that precede a municipality's name.
NAME_PREFIXES = ("Prefeitura Municipal de ", "Prefeitura Municipal do ")

# Maps ledger columns to extract header names, in the standard column order.
EXTRACT_HEADERS = {
    "entity": "Instituição",
    "entity_code": "Cod.IBGE",
    "state": "UF",
    "population": "População",
    "stage": "Coluna",
    "account": "Conta",
    "account_id": "Identificador da Conta",
    "amount": "Valor",
}

# Label that precedes the budget year in the first line of an extract.
PREAMBLE_YEAR_LABEL = "Exercício: "
