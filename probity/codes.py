"""Code tables, record layouts and fixed labels.

Values that must match the published data exactly are kept here, in natural order, as data.
"""

from __future__ import annotations

import datetime as dt

DEFAULT_AS_OF = dt.datetime(2024, 6, 15, 0, 0)

# Person kind (tp_pessoa) labels; any other code has no label.
PERSON_KIND = {1: "Física", 2: "Jurídica", 3: "Estrangeira"}

# Supplier kind (tp_fornecedor) labels; any other code, null included, is "Não informado".
SUPPLIER_KIND = {1: "Física", 2: "Jurídica"}

# Company size (id_tipo_empresa) labels.
COMPANY_SIZE = {1: "Micro Empresa", 3: "Empresa de Pequeno Porte", 5: "Demais"}

# Link of a person to its owner supplier (tp_vinculo_fornecedor).
LINK_ROLE = {1: "Fornecedor", 8: "Fornecedor", 3: "Sócio", 4: "Dirigente", 7: "Sócio e Dirigente"}

# Material or service (item classification code).
MATERIAL_SERVICE = {1: "Material", 2: "Serviço"}

# Contracting unit sphere and branch of government.
GOVERNMENT_SPHERE = {1: "Municipal", 2: "Estadual", 3: "Federal"}
GOVERNMENT_BRANCH = {1: "Executivo", 2: "Legislativo", 3: "Judiciario"}

# Contract type (id_cntr_tipo_contrato).
CONTRACT_TYPE = {50: "CONTRATO", 51: "CREDENCIAMENTO", 52: "COMODATO", 53: "ARRENDAMENTO", 54: "CONCESSÃO"}

NOT_INFORMED = "Não informado"
NOT_INFORMED_TITLE = "Não Informado"

# Link codes that mark the principal person of a supplier.
PRINCIPAL_LINKS = (1, 8)

# Amendment types that extend a contract's term.
EXTENSION_AMENDMENT_TYPES = (2, 5, 7, 8)

# Sanction occurrence types (id_tp_ocorrencia).
OCC_OTHER = 1
OCC_SUSPENSION = 3
OCC_UNFITNESS = 4
OCC_IMPEDIMENT = 5
OCC_INACTIVATION = 6
OCC_GENERIC = 7
OCC_DYNAMIC = 10

# Penalty kinds kept in the supplier penalty mart, with their published names.
PENALTY_KINDS = {OCC_UNFITNESS: "Inidoneidade", OCC_IMPEDIMENT: "Impeditiva", OCC_SUSPENSION: "Suspensão"}

# Origin tag of penalties that come from the supplier registry.
PENALTY_ORIGIN = "SICAF"

# Certificate issuers checked by the compliance indicators.
FEDERAL_ISSUERS = (1, 2, 7)
LOCAL_ISSUERS = (4, 5)

# Indicator ordinals of the compliance table.
IND_ACCREDITATION = 1
IND_IMPEDIMENT = 2
IND_ACTIVE_PENALTIES = 3
IND_SERVANT_LINK = 4
IND_FEDERAL = 5
IND_LOCAL = 6

# Indicator names (ours), by ordinal, for the published indicator table.
INDICATOR_LABELS = {
    IND_ACCREDITATION: "Credenciamento no cadastro de fornecedores",
    IND_IMPEDIMENT: "Ocorrência impeditiva de licitar vigente",
    IND_ACTIVE_PENALTIES: "Penalidades vigentes",
    IND_SERVANT_LINK: "Sócio com vínculo no serviço público",
    IND_FEDERAL: "Regularidade fiscal e trabalhista federal",
    IND_LOCAL: "Regularidade fiscal estadual e municipal",
}

# Supplier history ordinals: bid history (1-4), contract history (5-8) and behaviour (1-3).
HIST_TENDERS = 1
HIST_TENDERS_WON = 2
HIST_ITEMS = 3
HIST_ITEMS_WON = 4
HIST_ACTIVE_CONTRACTS = 5
HIST_EXPIRED_CONTRACTS = 6
HIST_ACTIVE_AGREEMENTS = 7
HIST_EXPIRED_AGREEMENTS = 8
BEH_APPEALS = 1
BEH_DISQUALIFICATIONS = 2
BEH_EXTENDED_CONTRACTS = 3

# Fixed-width layouts of the company registry: field -> (start, end), zero-based, end-exclusive.
COMPANY_LAYOUT = {
    "cnpj": (3, 17),
    "matriz_filial": (17, 18),
    "razao_social": (18, 168),
    "nome_fantasia": (168, 223),
    "situacao": (223, 225),
    "data_situacao": (225, 233),
    "motivo_situacao": (233, 235),
    "nome_cidade_exterior": (235, 290),
    "cod_pais": (290, 293),
    "nome_pais": (293, 363),
    "cod_natureza_juridica": (363, 367),
    "data_inicio_atividade": (367, 375),
    "cnae": (375, 382),
    "descricao_logradouro": (382, 402),
    "logradouro": (402, 462),
    "numero": (462, 468),
    "complemento": (468, 624),
    "bairro": (624, 674),
    "cep": (674, 682),
    "uf": (682, 684),
    "cod_municipio": (684, 688),
    "municipio": (688, 732),
    "telefone1": (738, 750),
    "telefone2": (750, 762),
    "fax": (762, 774),
    "email": (774, 889),
    "qualificacao_responsavel": (889, 891),
    "capital_social": (891, 905),
    "porte_empresa": (905, 907),
    "opcao_simples": (907, 908),
    "data_opcao_simples": (908, 916),
    "data_exclusao_simples": (916, 924),
    "opcao_mei": (924, 925),
    "situacao_especial": (925, 948),
    "data_situacao_especial": (948, 956),
}

PARTNER_LAYOUT = {
    "cnpj": (3, 17),
    "id_socio": (17, 18),
    "nome_socio": (18, 168),
    "cnpj_cpf_socio": (168, 182),
    "cod_qualificacao": (182, 184),
    "percentual": (184, 189),
    "data_entrada": (189, 197),
    "cod_pais": (197, 200),
    "nome_pais": (200, 270),
    "cpf_representante_legal": (270, 281),
    "nome_representante_legal": (281, 341),
    "cod_qualificacao_rep_legal": (341, 343),
}

COMPANY_RECORD = "1"
PARTNER_RECORD = "2"
COMPANY_MIN_LENGTH = 889

# Target widths that reject a registry record when exceeded.
COMPANY_EMAIL_WIDTH = 100
PARTNER_NAME_WIDTH = 100

# Penalty names of the state report, in matching priority order, and the repaired spellings.
REPORT_PENALTY_KEYWORDS = (
    "Inidoneidade",
    "Suspensão por até 2 anos",
    "Suspensão por até 5 anos",
    "Suspensão por DecisãoJudicial",
    "Suspensão por Decisão",
)
REPORT_PENALTY_ALIASES = {
    "Suspensão por DecisãoJudicial": "Suspensão por Decisão Judicial",
    "Suspensão por Decisão": "Suspensão por Decisão Judicial",
}

# Columns of the state HTML sanction exports, after the ignored first cell, by kind.
HTML_COMMON_COLUMNS = (
    "PODER", "SECRETARIA/ORGAO", "UGE", "NUMERO DO PROCESSO", "TIPO DE PESSOA", "RAZAO SOCIAL/NOME",
    "CNPJ/CPF", "TIPO DE SANCAO",
)
HTML_KIND_COLUMNS = {
    "Advertencias": (),
    "Multas": ("VALOR MULTA",),
    "SançõesRestritivas": ("PERIODO DE SANCAO", "DATA INICIO", "DATA TERMINO", "ABRANGENCIA DA PENALIDADE"),
}
HTML_VALUE_CAPTION = "Visualizar descrição do valor"
HTML_NO_RECORDS = "Nenhum registro encontrado"
