WITH rules AS (
  SELECT SOURCE_SYSTEM, r.rule, r.bad FROM silver_strict,
  LATERAL (SELECT unnest([
    {'rule': 'required:INVOICE_ID', 'bad': INVOICE_ID IS NULL},
    {'rule': 'required:INVOICE_NUMBER', 'bad': INVOICE_NUMBER IS NULL},
    {'rule': 'required:VENDOR_ID', 'bad': VENDOR_ID IS NULL},
    {'rule': 'required:VENDOR_NAME', 'bad': VENDOR_NAME IS NULL},
    {'rule': 'required:INVOICE_DATE', 'bad': INVOICE_DATE IS NULL},
    {'rule': 'required:DUE_DATE', 'bad': DUE_DATE IS NULL},
    {'rule': 'required:INVOICE_AMOUNT', 'bad': INVOICE_AMOUNT IS NULL},
    {'rule': 'required:CURRENCY_CODE', 'bad': CURRENCY_CODE IS NULL},
    {'rule': 'required:PAYMENT_TERMS', 'bad': PAYMENT_TERMS IS NULL},
    {'rule': 'required:GL_ACCOUNT', 'bad': GL_ACCOUNT IS NULL},
    {'rule': 'required:COST_CENTER', 'bad': COST_CENTER IS NULL},
    {'rule': 'required:APPROVAL_STATUS', 'bad': APPROVAL_STATUS IS NULL},
    {'rule': 'required:CREATED_AT', 'bad': CREATED_AT IS NULL},
    {'rule': 'length:INVOICE_ID', 'bad': length(INVOICE_ID) > 20},
    {'rule': 'length:INVOICE_NUMBER', 'bad': length(INVOICE_NUMBER) > 30},
    {'rule': 'length:VENDOR_ID', 'bad': length(VENDOR_ID) > 15},
    {'rule': 'length:VENDOR_NAME', 'bad': length(VENDOR_NAME) > 100},
    {'rule': 'length:CURRENCY_CODE', 'bad': length(CURRENCY_CODE) > 3},
    {'rule': 'length:PAYMENT_TERMS', 'bad': length(PAYMENT_TERMS) > 20},
    {'rule': 'length:PO_NUMBER', 'bad': length(PO_NUMBER) > 20},
    {'rule': 'length:LINE_DESCRIPTION', 'bad': length(LINE_DESCRIPTION) > 200},
    {'rule': 'length:GL_ACCOUNT', 'bad': length(GL_ACCOUNT) > 20},
    {'rule': 'length:COST_CENTER', 'bad': length(COST_CENTER) > 20},
    {'rule': 'length:APPROVAL_STATUS', 'bad': length(APPROVAL_STATUS) > 20},
    {'rule': 'format:INVOICE_ID', 'bad': (SOURCE_SYSTEM = 'BAAN' AND NOT regexp_full_match(INVOICE_ID, 'BAN-[0-9]{3,}'))
                                       OR (SOURCE_SYSTEM = 'WORKDAY' AND NOT regexp_full_match(INVOICE_ID, 'WD-[0-9]{3,}'))},
    {'rule': 'format:VENDOR_ID', 'bad': (SOURCE_SYSTEM = 'BAAN' AND NOT regexp_full_match(VENDOR_ID, 'BV-[0-9]{3,}'))
                                      OR (SOURCE_SYSTEM = 'WORKDAY' AND NOT regexp_full_match(VENDOR_ID, 'WS-[0-9]{3,}'))},
    {'rule': 'format:GL_ACCOUNT', 'bad': (SOURCE_SYSTEM = 'BAAN' AND NOT regexp_full_match(GL_ACCOUNT, 'GL-[0-9]{3,}'))
                                       OR (SOURCE_SYSTEM = 'WORKDAY' AND NOT regexp_full_match(GL_ACCOUNT, 'LA-[0-9]{4,}'))},
    {'rule': 'format:INVOICE_NUMBER', 'bad': SOURCE_SYSTEM = 'WORKDAY' AND NOT regexp_full_match(INVOICE_NUMBER, 'WD-AP-[0-9]{5,}')},
    {'rule': 'format:PO_NUMBER', 'bad': SOURCE_SYSTEM = 'WORKDAY' AND NOT regexp_full_match(PO_NUMBER, 'WPO-[0-9]{4,}')},
    {'rule': 'positive:INVOICE_AMOUNT', 'bad': SOURCE_SYSTEM = 'WORKDAY' AND INVOICE_AMOUNT <= 0}
  ]) AS r)
)
SELECT SOURCE_SYSTEM, rule, count(*) AS violations FROM rules WHERE bad GROUP BY 1, 2
